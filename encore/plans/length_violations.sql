-- text values over their declared byte limits, per limited column
WITH sp AS (SELECT e.level, s.song_id, s.artist_id, e.location, e.user_agent FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title),
pl AS (SELECT * FROM log_events WHERE page = 'NextSong')
SELECT table_name, column_name, CAST(max_bytes AS INTEGER) AS max_bytes, over_count FROM (VALUES
 ('log_events_staging', 'artist', 500, (SELECT count(*) FILTER (WHERE strlen(artist) > 500) FROM log_events)),
 ('log_events_staging', 'auth', 25, (SELECT count(*) FILTER (WHERE strlen(auth) > 25) FROM log_events)),
 ('log_events_staging', 'first_name', 100, (SELECT count(*) FILTER (WHERE strlen(first_name) > 100) FROM log_events)),
 ('log_events_staging', 'gender', 10, (SELECT count(*) FILTER (WHERE strlen(gender) > 10) FROM log_events)),
 ('log_events_staging', 'last_name', 100, (SELECT count(*) FILTER (WHERE strlen(last_name) > 100) FROM log_events)),
 ('log_events_staging', 'level', 10, (SELECT count(*) FILTER (WHERE strlen(level) > 10) FROM log_events)),
 ('log_events_staging', 'location', 250, (SELECT count(*) FILTER (WHERE strlen(location) > 250) FROM log_events)),
 ('log_events_staging', 'method', 10, (SELECT count(*) FILTER (WHERE strlen(method) > 10) FROM log_events)),
 ('log_events_staging', 'page', 50, (SELECT count(*) FILTER (WHERE strlen(page) > 50) FROM log_events)),
 ('log_events_staging', 'song', 500, (SELECT count(*) FILTER (WHERE strlen(song) > 500) FROM log_events)),
 ('log_events_staging', 'user_agent', 250, (SELECT count(*) FILTER (WHERE strlen(user_agent) > 250) FROM log_events)),
 ('songs_staging', 'artist_id', 30, (SELECT count(*) FILTER (WHERE strlen(artist_id) > 30) FROM song_records)),
 ('songs_staging', 'artist_location', 500, (SELECT count(*) FILTER (WHERE strlen(artist_location) > 500) FROM song_records)),
 ('songs_staging', 'artist_name', 500, (SELECT count(*) FILTER (WHERE strlen(artist_name) > 500) FROM song_records)),
 ('songs_staging', 'song_id', 30, (SELECT count(*) FILTER (WHERE strlen(song_id) > 30) FROM song_records)),
 ('songs_staging', 'title', 500, (SELECT count(*) FILTER (WHERE strlen(title) > 500) FROM song_records)),
 ('songplays', 'level', 10, (SELECT count(*) FILTER (WHERE strlen(level) > 10) FROM sp)),
 ('songplays', 'song_id', 30, (SELECT count(*) FILTER (WHERE strlen(song_id) > 30) FROM sp)),
 ('songplays', 'artist_id', 30, (SELECT count(*) FILTER (WHERE strlen(artist_id) > 30) FROM sp)),
 ('songplays', 'location', 250, (SELECT count(*) FILTER (WHERE strlen(location) > 250) FROM sp)),
 ('songplays', 'user_agent', 250, (SELECT count(*) FILTER (WHERE strlen(user_agent) > 250) FROM sp)),
 ('users', 'first_name', 100, (SELECT count(*) FILTER (WHERE strlen(first_name) > 100) FROM pl)),
 ('users', 'last_name', 100, (SELECT count(*) FILTER (WHERE strlen(last_name) > 100) FROM pl)),
 ('users', 'gender', 10, (SELECT count(*) FILTER (WHERE strlen(gender) > 10) FROM pl)),
 ('users', 'level', 10, (SELECT count(*) FILTER (WHERE strlen(level) > 10) FROM pl)),
 ('songs', 'song_id', 30, (SELECT count(*) FILTER (WHERE strlen(song_id) > 30) FROM song_records)),
 ('songs', 'title', 100, (SELECT count(*) FILTER (WHERE strlen(title) > 100) FROM song_records)),
 ('songs', 'artist_id', 30, (SELECT count(*) FILTER (WHERE strlen(artist_id) > 30) FROM song_records)),
 ('artists', 'artist_id', 30, (SELECT count(*) FILTER (WHERE strlen(artist_id) > 30) FROM song_records)),
 ('artists', 'name', 100, (SELECT count(*) FILTER (WHERE strlen(artist_name) > 100) FROM song_records)),
 ('artists', 'location', 100, (SELECT count(*) FILTER (WHERE strlen(artist_location) > 100) FROM song_records))
) AS t(table_name, column_name, max_bytes, over_count)
