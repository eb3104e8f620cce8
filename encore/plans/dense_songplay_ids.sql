-- the fact with ids 0..n-1 in the order of all its columns, NULLs first
WITH f AS (
  SELECT epoch_ms(e.ts) AS start_time,
         CAST(coalesce(TRY_CAST(NULLIF(trim(e.user_id), '') AS INTEGER), -1) AS INTEGER) AS user_id,
         e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
  FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
)
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
FROM f
