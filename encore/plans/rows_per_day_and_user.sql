-- fact rows of every day and of every user
WITH f AS (SELECT epoch_ms(e.ts) AS start_time, coalesce(TRY_CAST(NULLIF(trim(e.user_id), '') AS INTEGER), -1) AS user_id
           FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title)
SELECT 'day' AS read_by, CAST(CAST(start_time AS DATE) AS VARCHAR) AS value, count(*) AS matching_rows FROM f GROUP BY ALL
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), count(*) FROM f GROUP BY ALL
