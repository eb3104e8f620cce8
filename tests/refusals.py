"""SQL counting the rows that make a build refuse to write, per job (0 means the job must succeed)."""

PLAYS = "(SELECT * FROM log_events WHERE page = 'NextSong')"
RULES = {
    "songplays": "SELECT count(*) FROM log_events WHERE ts IS NULL",
    "time": "SELECT count(*) FROM log_events WHERE ts IS NULL",
    "users": f"""SELECT count(*) FROM {PLAYS} WHERE first_name IS NULL OR last_name IS NULL OR gender IS NULL OR level IS NULL
                 OR strlen(first_name) > 100 OR strlen(last_name) > 100 OR strlen(gender) > 10 OR strlen(level) > 10""",
    "songs": """SELECT count(*) FROM song_records WHERE song_id IS NULL OR title IS NULL OR artist_id IS NULL OR duration IS NULL
                OR strlen(title) > 100""",
    "artists": """SELECT count(*) FROM song_records WHERE artist_id IS NULL OR artist_name IS NULL
                  OR strlen(artist_name) > 100 OR strlen(artist_location) > 100""",
    "log_events_staging": """SELECT count(*) FROM log_events WHERE auth IS NULL
                             OR (trim(user_id) <> '' AND TRY_CAST(trim(user_id) AS INTEGER) IS NULL)""",
    "songs_staging": """SELECT count(*) FROM song_records WHERE num_songs IS NULL OR artist_id IS NULL OR artist_name IS NULL
                        OR title IS NULL OR duration IS NULL""",
}
STAR = ("songplays", "users", "songs", "artists", "time")
JOB_RULES = {
    "build_songplays": ("songplays",),
    "build_users": ("users",),
    "build_songs": ("songs",),
    "songs_exact_duration": ("songs",),
    "build_artists": ("artists",),
    "build_time": ("time",),
    "build_star": STAR,
    "write_sorted_dimensions": STAR,
    "full_refresh": ("log_events_staging", "songs_staging", *STAR),
    "songplays_enriched": ("songplays", "songs", "artists"),
    "songplays_with_calendar": ("songplays", "time"),
    "stage_log_events": ("log_events_staging",),
    "stage_song_records": ("songs_staging",),
    "assign_identity": (),
    "scan_table": ("songs_staging",),
    "create_table": ("songs_staging",),
    "drop_table": ("songs_staging",),
    "reset_schema": ("songs_staging",),
    "load_staging": ("log_events_staging", "songs_staging"),
    "layout_bucketed": ("time",),
    "layout_sorted": ("songs",),
    "layout_replicated": ("songplays", "songs"),
    "append_columns": ("songplays",),
    "rebuild_star_from_staging": ("log_events_staging", "songplays", "users", "time"),
}


def must_refuse(con, job: str) -> bool:
    return any(con.execute(RULES[r]).fetchone()[0] > 0 for r in JOB_RULES.get(job, ()))
