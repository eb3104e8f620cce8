-- star tables with their sort keys and row counts
SELECT * FROM (VALUES
  ('songplays', 'user_id', (SELECT count(*) FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title)),
  ('users', 'user_id', (SELECT count(*) FROM log_events WHERE page = 'NextSong')),
  ('songs', 'song_id', (SELECT count(*) FROM song_records)),
  ('artists', 'artist_id', (SELECT count(*) FROM song_records)),
  ('time', 'start_time', (SELECT count(*) FROM log_events))
) AS t(table_name, sort_column, row_count)
