-- distinct plays by weekday name and hour, with distinct listeners
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong')
SELECT dayname(epoch_ms(ts)) AS weekday, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT CASE WHEN trim(user_id) <> '' THEN user_id END) AS listeners
FROM p GROUP BY 1, 2
