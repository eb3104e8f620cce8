-- sessions re-derived per user with a 30-minute inactivity gap
WITH u AS (SELECT TRY_CAST(trim(user_id) AS INTEGER) AS uid, ts FROM (SELECT DISTINCT * FROM log_events WHERE trim(user_id) <> '' AND ts IS NOT NULL)),
g AS (SELECT uid, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS new FROM u WINDOW w AS (PARTITION BY uid ORDER BY ts)),
s AS (SELECT uid, ts, sum(new) OVER (PARTITION BY uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sno FROM g)
SELECT uid AS user_id, CAST(sno AS INTEGER) AS session_no, epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at, count(*) AS events
FROM s GROUP BY uid, sno
