-- rows added by one star build over the raw inputs, per table, in build order
SELECT * FROM (VALUES
  ('songplays', (SELECT count(*) FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title)),
  ('users', (SELECT count(*) FROM log_events WHERE page = 'NextSong')),
  ('songs', (SELECT count(*) FROM song_records)),
  ('artists', (SELECT count(*) FROM song_records)),
  ('time', (SELECT count(*) FROM log_events))
) AS t(table_name, rows_added)
