-- rows and plays of each event day, as published two days later and by the last version of every log file
WITH r AS (SELECT file_path, modified_at, CAST(epoch_ms(CAST(CAST(body AS JSON)->>'ts' AS BIGINT)) AS DATE) AS d, CAST(body AS JSON)->>'page' AS page
           FROM log_deliveries),
days AS (SELECT DISTINCT d FROM r WHERE d IS NOT NULL),
v AS (SELECT DISTINCT file_path, modified_at FROM log_deliveries),
b AS (SELECT days.d, v.file_path, max(v.modified_at) AS modified_at
      FROM days JOIN v ON v.modified_at < CAST(days.d + INTERVAL 2 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' GROUP BY ALL),
a AS (SELECT file_path, max(modified_at) AS modified_at FROM v GROUP BY ALL),
before AS (SELECT d, count(*) AS n, count(*) FILTER (page = 'NextSong') AS p FROM r JOIN b USING (d, file_path, modified_at) GROUP BY d),
after AS (SELECT d, count(*) AS n, count(*) FILTER (page = 'NextSong') AS p FROM r JOIN a USING (file_path, modified_at) WHERE d IS NOT NULL GROUP BY d)
SELECT d AS event_date, coalesce(before.n, 0) AS events_before, coalesce(before.p, 0) AS plays_before,
       coalesce(after.n, 0) AS events_after, coalesce(after.p, 0) AS plays_after
FROM before FULL JOIN after USING (d)
