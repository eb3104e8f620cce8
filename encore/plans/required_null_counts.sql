-- NULL counts of every required column of the seven tables, before any check
WITH ev AS (SELECT *, TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER) AS uid FROM log_events),
sp AS (SELECT e.ts, s.song_id FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title),
pl AS (SELECT * FROM ev WHERE page = 'NextSong')
SELECT * FROM (VALUES
 ('log_events_staging', 'auth', (SELECT count(*) FILTER (WHERE auth IS NULL) FROM ev)),
 ('songs_staging', 'num_songs', (SELECT count(*) FILTER (WHERE num_songs IS NULL) FROM song_records)),
 ('songs_staging', 'artist_id', (SELECT count(*) FILTER (WHERE artist_id IS NULL) FROM song_records)),
 ('songs_staging', 'artist_name', (SELECT count(*) FILTER (WHERE artist_name IS NULL) FROM song_records)),
 ('songs_staging', 'title', (SELECT count(*) FILTER (WHERE title IS NULL) FROM song_records)),
 ('songs_staging', 'duration', (SELECT count(*) FILTER (WHERE duration IS NULL) FROM song_records)),
 ('songplays', 'songplay_id', 0),
 ('songplays', 'start_time', (SELECT count(*) FILTER (WHERE ts IS NULL) FROM sp)),
 ('songplays', 'user_id', 0),
 ('users', 'user_id', (SELECT count(*) FILTER (WHERE uid IS NULL) FROM pl)),
 ('users', 'first_name', (SELECT count(*) FILTER (WHERE first_name IS NULL) FROM pl)),
 ('users', 'last_name', (SELECT count(*) FILTER (WHERE last_name IS NULL) FROM pl)),
 ('users', 'gender', (SELECT count(*) FILTER (WHERE gender IS NULL) FROM pl)),
 ('users', 'level', (SELECT count(*) FILTER (WHERE level IS NULL) FROM pl)),
 ('songs', 'song_id', (SELECT count(*) FILTER (WHERE song_id IS NULL) FROM song_records)),
 ('songs', 'title', (SELECT count(*) FILTER (WHERE title IS NULL) FROM song_records)),
 ('songs', 'artist_id', (SELECT count(*) FILTER (WHERE artist_id IS NULL) FROM song_records)),
 ('songs', 'duration', (SELECT count(*) FILTER (WHERE duration IS NULL) FROM song_records)),
 ('artists', 'artist_id', (SELECT count(*) FILTER (WHERE artist_id IS NULL) FROM song_records)),
 ('artists', 'name', (SELECT count(*) FILTER (WHERE artist_name IS NULL) FROM song_records)),
 ('time', 'start_time', (SELECT count(*) FILTER (WHERE ts IS NULL) FROM ev))
) AS t(table_name, column_name, null_count)
