-- time dimension with one row per distinct event time
WITH t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM log_events WHERE ts IS NOT NULL)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(floor((dayofyear(start_time) - 1) / 7) + 1 AS INTEGER) AS week,
       strftime(start_time, '%b') AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       rpad(dayname(start_time), 9, ' ') AS weekday
FROM t
