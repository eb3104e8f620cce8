-- the seven tables after drop: none exists
SELECT * FROM (VALUES
  ('log_events_staging', false, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT)),
  ('songs_staging', false, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT)),
  ('songplays', false, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT)),
  ('users', false, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT)),
  ('songs', false, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT)),
  ('artists', false, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT)),
  ('time', false, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT))
) AS t(table_name, "exists", columns, row_count)
