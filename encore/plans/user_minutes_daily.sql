-- distinct plays and minutes listened per user and day
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND trim(user_id) <> '')
SELECT TRY_CAST(trim(user_id) AS INTEGER) AS user_id, CAST(epoch_ms(ts) AS DATE) AS play_date,
       count(*) AS plays, coalesce(CAST(sum(CAST(length AS DECIMAL(38,9))) AS DOUBLE), 0) / 60.0 AS minutes
FROM p GROUP BY 1, 2
