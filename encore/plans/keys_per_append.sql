-- rows, keys new to the table and keys stored before, for each append to a dimension table
WITH s AS (SELECT CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS d, CAST(body AS JSON) AS b FROM song_deliveries),
e AS (SELECT TRY_CAST(NULLIF(regexp_extract(log_file, '\d{4}-\d{2}-\d{2}'), '') AS DATE) AS d, * FROM log_events),
r AS (
  SELECT d, 'songs' AS t, b->>'song_id' AS k FROM s
  UNION ALL SELECT d, 'artists', b->>'artist_id' FROM s
  UNION ALL SELECT d, 'users', CAST(TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER) AS VARCHAR) FROM e WHERE page = 'NextSong'
  UNION ALL SELECT d, 'time', CAST(ts AS VARCHAR) FROM e),
f AS (SELECT *, coalesce(d, DATE '0001-01-01') AS o, min(coalesce(d, DATE '0001-01-01')) OVER (PARTITION BY t, k) AS first FROM r)
SELECT d AS append_date, t AS table_name, count(*) AS rows_added, count(*) FILTER (WHERE k IS NULL) AS null_keys,
       count(DISTINCT k) FILTER (WHERE o = first) AS new_keys, count(DISTINCT k) FILTER (WHERE o > first) AS stored_keys
FROM f GROUP BY d, t
