-- fact rows joined to the time dimension on start_time
WITH f AS (SELECT epoch_ms(e.ts) AS start_time, CAST(coalesce(TRY_CAST(NULLIF(trim(e.user_id), '') AS INTEGER), -1) AS INTEGER) AS user_id,
                  s.song_id, e.level
           FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title),
t AS (SELECT epoch_ms(ts) AS start_time FROM log_events)
SELECT f.start_time, f.user_id, f.song_id, f.level,
       CAST(hour(t.start_time) AS INTEGER) AS hour, CAST(day(t.start_time) AS INTEGER) AS day,
       CAST(floor((dayofyear(t.start_time) - 1) / 7) + 1 AS INTEGER) AS week, strftime(t.start_time, '%b') AS month,
       CAST(year(t.start_time) AS INTEGER) AS year, rpad(dayname(t.start_time), 9, ' ') AS weekday
FROM f JOIN t ON f.start_time = t.start_time
