-- table sizes after a full refresh: two staging tables and five star tables
SELECT * FROM (VALUES
  ('log_events_staging', (SELECT count(*) FROM log_events)),
  ('songs_staging', (SELECT count(*) FROM song_records)),
  ('songplays', (SELECT count(*) FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title)),
  ('users', (SELECT count(*) FROM log_events WHERE page = 'NextSong')),
  ('songs', (SELECT count(*) FROM song_records)),
  ('artists', (SELECT count(*) FROM song_records)),
  ('time', (SELECT count(*) FROM log_events))
) AS t(table_name, row_count)
