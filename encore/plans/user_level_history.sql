-- subscription level validity intervals per user
WITH u AS (SELECT TRY_CAST(trim(user_id) AS INTEGER) AS uid, ts, level FROM (SELECT DISTINCT * FROM log_events WHERE trim(user_id) <> '' AND ts IS NOT NULL)),
o AS (SELECT uid, ts, level, lag(level) OVER (PARTITION BY uid ORDER BY ts, level) AS pl FROM u),
s AS (SELECT uid, ts, level FROM o WHERE pl IS NULL OR pl <> level)
SELECT uid AS user_id, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER (PARTITION BY uid ORDER BY ts, level)) AS valid_to,
       lead(ts) OVER (PARTITION BY uid ORDER BY ts, level) IS NULL AS is_current
FROM s
