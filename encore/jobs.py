"""The catalogue of runnable jobs, by name, and the reference SQL that states what each returns.

Every job is a function ``(spark, base)`` where ``base`` is a folder holding the
raw input tables as ``<name>.parquet``.  ``python -m encore.cli`` runs them.
"""

from __future__ import annotations

from encore.plans import (
    approx_jobs,
    clustering,
    corrections,
    dimension_jobs,
    graph_jobs,
    incremental,
    key_audit,
    layout_jobs,
    load_jobs,
    model_jobs,
    operator_jobs,
    quality,
    rebuild,
    reports,
    similarity_jobs,
    star_jobs,
)

JOBS = {
    "build_songplays": star_jobs.build_songplays,
    "build_users": star_jobs.build_users,
    "build_songs": star_jobs.build_songs,
    "build_artists": star_jobs.build_artists,
    "build_time": star_jobs.build_time,
    "build_star": star_jobs.build_star,
    "full_refresh": star_jobs.full_refresh,
    "stage_log_events": star_jobs.stage_log_events,
    "stage_song_records": star_jobs.stage_song_records,
    "assign_identity": star_jobs.assign_identity,
    "songplays_plays_only": star_jobs.songplays_plays_only,
    "match_ignore_trailing_blanks": star_jobs.match_ignore_trailing_blanks,
    "songs_exact_duration": star_jobs.songs_exact_duration,
    "time_distinct": star_jobs.time_distinct,
    "load_staging_events": load_jobs.load_staging_events,
    "load_staging_songs": load_jobs.load_staging_songs,
    "quarantine_bad_log_lines": load_jobs.quarantine_bad_log_lines,
    "stage_valid_log_lines": load_jobs.stage_valid_log_lines,
    "quarantine_bad_song_files": load_jobs.quarantine_bad_song_files,
    "check_not_null": quality.check_not_null,
    "check_length": quality.check_length,
    "audit_primary_keys": quality.audit_primary_keys,
    "artist_conflicts": quality.artist_conflicts,
    "song_id_conflicts": quality.song_id_conflicts,
    "ambiguous_song_keys": quality.ambiguous_song_keys,
    "dedupe_log_events": quality.dedupe_log_events,
    "late_event_report": quality.late_event_report,
    "late_file_report": quality.late_file_report,
    "rewritten_files": quality.rewritten_files,
    "files_under_prefix": quality.files_under_prefix,
    "out_of_order_events": quality.out_of_order_events,
    "session_user_conflicts": quality.session_user_conflicts,
    "plays_by_hour_weekday": reports.plays_by_hour_weekday,
    "top_songs": reports.top_songs,
    "top_artists": reports.top_artists,
    "daily_active_users": reports.daily_active_users,
    "level_share_by_day": reports.level_share_by_day,
    "status_counts_daily": reports.status_counts_daily,
    "plays_by_state": reports.plays_by_state,
    "plays_by_platform": reports.plays_by_platform,
    "user_minutes_daily": reports.user_minutes_daily,
    "hourly_rollup": reports.hourly_rollup,
    "match_rate_by_day": reports.match_rate_by_day,
    "unmatched_play_report": reports.unmatched_play_report,
    "songs_never_played": reports.songs_never_played,
    "session_summary": reports.session_summary,
    "inactivity_sessions": reports.inactivity_sessions,
    "logged_out_session_link": reports.logged_out_session_link,
    "listening_streaks": reports.listening_streaks,
    "weekly_cohort_retention": reports.weekly_cohort_retention,
    "churned_users": reports.churned_users,
    "upgrade_funnel": reports.upgrade_funnel,
    "song_trend_weekly": reports.song_trend_weekly,
    "first_last_play_per_user": reports.first_last_play_per_user,
    "registration_to_first_play": reports.registration_to_first_play,
    "user_level_history": reports.user_level_history,
    "songplays_with_calendar": layout_jobs.songplays_with_calendar,
    "songplays_enriched": layout_jobs.songplays_enriched,
    "write_sorted_dimensions": layout_jobs.write_sorted_dimensions,
    "users_latest": dimension_jobs.users_latest,
    "artists_deduped": dimension_jobs.artists_deduped,
    "upsert_users_latest": dimension_jobs.upsert_users_latest,
    "normalized_song_match": dimension_jobs.normalized_song_match,
    "duration_aware_match": dimension_jobs.duration_aware_match,
    "append_star_batch": incremental.append_star_batch,
    "incremental_file_load": incremental.incremental_file_load,
    "file_load_exactly_once": incremental.file_load_exactly_once,
    "approx_distinct_listeners": approx_jobs.approx_distinct_listeners,
    "approx_length_quantiles": approx_jobs.approx_length_quantiles,
    "approx_top_songs": approx_jobs.approx_top_songs,
    "artist_graph_rank": graph_jobs.artist_graph_rank,
    "churn_model": model_jobs.churn_model,
    "user_taste_clusters": model_jobs.user_taste_clusters,
    "co_listened_artists": similarity_jobs.co_listened_artists,
    "near_duplicate_titles": similarity_jobs.near_duplicate_titles,
    "song_recommendations": similarity_jobs.song_recommendations,
    "load_json_paths": operator_jobs.load_json_paths,
    "load_json_auto": operator_jobs.load_json_auto,
    "scan_prefix": operator_jobs.scan_prefix,
    "coerce_on_load": operator_jobs.coerce_on_load,
    "scan_table": operator_jobs.scan_table,
    "append_positional": operator_jobs.append_positional,
    "append_columns": operator_jobs.append_columns,
    "create_table": operator_jobs.create_table,
    "drop_table": operator_jobs.drop_table,
    "reset_schema": operator_jobs.reset_schema,
    "load_staging": operator_jobs.load_staging,
    "layout_bucketed": operator_jobs.layout_bucketed,
    "layout_replicated": operator_jobs.layout_replicated,
    "layout_sorted": operator_jobs.layout_sorted,
    "project": operator_jobs.project,
    "rename_to_target": operator_jobs.rename_to_target,
    "filter_equals": operator_jobs.filter_equals,
    "left_join_two_keys": operator_jobs.left_join_two_keys,
    "null_default": operator_jobs.null_default,
    "epoch_millis_to_ts": operator_jobs.epoch_millis_to_timestamp,
    "ts_hour": operator_jobs.hour_of_event,
    "ts_day": operator_jobs.day_of_event,
    "ts_week": operator_jobs.week_of_event,
    "ts_month_name": operator_jobs.month_name_of_event,
    "ts_year": operator_jobs.year_of_event,
    "ts_weekday_name": operator_jobs.weekday_name_of_event,
    "cast_text_to_int": operator_jobs.cast_text_to_int,
    "numeric_scale_zero": operator_jobs.numeric_scale_zero,
    "audit_primary_key": quality.audit_primary_keys,
    "identity_column": star_jobs.assign_identity,
    "concurrent_sessions": reports.concurrent_sessions,
    "correct_rewritten_files": corrections.correct_rewritten_files,
    "rebuild_star_from_staging": rebuild.rebuild_star_from_staging,
    "erase_departed_users": rebuild.erase_departed_users,
    "audit_keys_per_append": key_audit.audit_keys_per_append,
    "songplays_clustered": clustering.songplays_clustered,
}

# Job name -> reference SQL file (relative to the package) over views named like the raw tables.
REFERENCE_SQL = {
    "build_users": "plans/users_dimension.sql",
    "build_songs": "plans/songs_dimension.sql",
    "build_artists": "plans/artists_dimension.sql",
    "build_time": "plans/time_dimension.sql",
    "build_star": "plans/star_row_counts.sql",
    "full_refresh": "plans/refresh_row_counts.sql",
    "load_staging_events": "plans/loaded_log_files.sql",
    "stage_log_events": "plans/staged_log_events.sql",
    "stage_song_records": "plans/staged_song_records.sql",
    "assign_identity": "plans/dense_songplay_ids.sql",
    "songs_exact_duration": "plans/songs_exact_dimension.sql",
    "time_distinct": "plans/distinct_time_dimension.sql",
    "check_not_null": "plans/required_null_counts.sql",
    "check_length": "plans/length_violations.sql",
    "audit_primary_keys": "plans/duplicate_primary_keys.sql",
    "artist_conflicts": "plans/artist_conflicts.sql",
    "song_id_conflicts": "plans/song_id_conflicts.sql",
    "ambiguous_song_keys": "plans/ambiguous_song_keys.sql",
    "dedupe_log_events": "plans/distinct_log_events.sql",
    "late_event_report": "plans/late_event_report.sql",
    "late_file_report": "plans/late_file_report.sql",
    "rewritten_files": "plans/rewritten_files.sql",
    "files_under_prefix": "plans/files_under_prefix.sql",
    "out_of_order_events": "plans/out_of_order_events.sql",
    "session_user_conflicts": "plans/session_user_conflicts.sql",
    "plays_by_hour_weekday": "plans/plays_by_hour_weekday.sql",
    "top_songs": "plans/top_songs_by_month.sql",
    "top_artists": "plans/top_artists.sql",
    "daily_active_users": "plans/daily_active_users.sql",
    "level_share_by_day": "plans/level_share_by_day.sql",
    "status_counts_daily": "plans/status_counts_daily.sql",
    "plays_by_state": "plans/plays_by_state.sql",
    "plays_by_platform": "plans/plays_by_platform.sql",
    "user_minutes_daily": "plans/user_minutes_daily.sql",
    "hourly_rollup": "plans/hourly_rollup.sql",
    "match_rate_by_day": "plans/match_rate_by_day.sql",
    "unmatched_play_report": "plans/unmatched_plays.sql",
    "songs_never_played": "plans/songs_never_played.sql",
    "session_summary": "plans/session_summary.sql",
    "inactivity_sessions": "plans/inactivity_sessions.sql",
    "logged_out_session_link": "plans/logged_out_session_link.sql",
    "listening_streaks": "plans/listening_streaks.sql",
    "weekly_cohort_retention": "plans/weekly_cohort_retention.sql",
    "churned_users": "plans/churned_users.sql",
    "upgrade_funnel": "plans/upgrade_funnel.sql",
    "song_trend_weekly": "plans/song_trend_weekly.sql",
    "first_last_play_per_user": "plans/first_last_play.sql",
    "registration_to_first_play": "plans/registration_to_first_play.sql",
    "user_level_history": "plans/user_level_history.sql",
    "users_latest": "plans/users_latest.sql",
    "upsert_users_latest": "plans/users_latest.sql",
    "artists_deduped": "plans/artists_majority.sql",
    "duration_aware_match": "plans/closest_duration_match.sql",
    "songplays_enriched": "plans/songplays_enriched.sql",
    "songplays_with_calendar": "plans/songplays_with_calendar.sql",
    "write_sorted_dimensions": "plans/sorted_table_counts.sql",
    "file_load_exactly_once": "plans/rows_per_log_file.sql",
    "incremental_file_load": "plans/files_after_watermark.sql",
    "co_listened_artists": "plans/co_listened_artists.sql",
    "scan_prefix": "plans/lines_under_prefix.sql",
    "coerce_on_load": "plans/staged_log_events.sql",
    "scan_table": "plans/staged_song_records.sql",
    "append_positional": "plans/artists_dimension.sql",
    "create_table": "plans/created_tables.sql",
    "drop_table": "plans/dropped_tables.sql",
    "reset_schema": "plans/reset_tables.sql",
    "load_staging": "plans/staging_row_counts.sql",
    "layout_bucketed": "plans/time_dimension.sql",
    "layout_sorted": "plans/songs_dimension.sql",
    "project": "plans/songs_dimension.sql",
    "rename_to_target": "plans/artists_dimension.sql",
    "filter_equals": "plans/play_events.sql",
    "left_join_two_keys": "plans/events_with_song_ids.sql",
    "null_default": "plans/user_key_default.sql",
    "epoch_millis_to_ts": "plans/event_timestamps.sql",
    "ts_hour": "plans/event_hours.sql",
    "ts_day": "plans/event_days.sql",
    "ts_week": "plans/event_weeks.sql",
    "ts_month_name": "plans/event_month_names.sql",
    "ts_year": "plans/event_years.sql",
    "ts_weekday_name": "plans/event_weekday_names.sql",
    "cast_text_to_int": "plans/user_id_casts.sql",
    "numeric_scale_zero": "plans/truncated_numbers.sql",
    "audit_primary_key": "plans/duplicate_primary_keys.sql",
    "identity_column": "plans/dense_songplay_ids.sql",
    "concurrent_sessions": "plans/concurrent_sessions.sql",
    "correct_rewritten_files": "plans/rewritten_file_changes.sql",
    "rebuild_star_from_staging": "plans/changed_matches.sql",
    "audit_keys_per_append": "plans/keys_per_append.sql",
}

# Streaming jobs take a landing folder of log files instead of a table folder;
# their reference SQL states the result once every file has landed.
STREAM_REFERENCE_SQL = {
    "stream_load_log_files": "streaming/staged_log_files.sql",
    "stream_dedupe_events": "plans/distinct_log_events.sql",
    "stream_plays_per_minute": "streaming/plays_per_minute.sql",
    "stream_active_users_window": "streaming/active_users_hourly_windows.sql",
    "stream_session_windows": "streaming/inactivity_sessions_unnumbered.sql",
    "stream_late_rows_replay": "streaming/published_day_counts.sql",
}
