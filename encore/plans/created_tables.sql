-- the seven tables after create: all exist; only songs_staging holds rows
SELECT * FROM (VALUES
  ('log_events_staging', true, ['artist string', 'auth string', 'first_name string', 'gender string', 'item_in_session int', 'last_name string', 'length decimal(18,0)', 'level string', 'location string', 'method string', 'page string', 'registration bigint', 'session_id int', 'song string', 'status int', 'ts timestamp_ntz', 'user_agent string', 'user_id int'], CAST(0 AS BIGINT)),
  ('songs_staging', true, ['num_songs int', 'artist_id string', 'artist_latitude decimal(18,0)', 'artist_longitude decimal(18,0)', 'artist_location string', 'artist_name string', 'song_id string', 'title string', 'duration decimal(18,0)', 'year int'], CAST((SELECT count(*) FROM song_records) AS BIGINT)),
  ('songplays', true, ['songplay_id bigint', 'start_time timestamp_ntz', 'user_id int', 'level string', 'song_id string', 'artist_id string', 'session_id int', 'location string', 'user_agent string'], CAST(0 AS BIGINT)),
  ('users', true, ['user_id int', 'first_name string', 'last_name string', 'gender string', 'level string'], CAST(0 AS BIGINT)),
  ('songs', true, ['song_id string', 'title string', 'artist_id string', 'year int', 'duration decimal(18,0)'], CAST(0 AS BIGINT)),
  ('artists', true, ['artist_id string', 'name string', 'location string', 'latitude decimal(18,0)', 'longitude decimal(18,0)'], CAST(0 AS BIGINT)),
  ('time', true, ['start_time timestamp_ntz', 'hour int', 'day int', 'week int', 'month string', 'year int', 'weekday string'], CAST(0 AS BIGINT))
) AS t(table_name, "exists", columns, row_count)
