-- distinct users and events in one-hour windows starting every fifteen minutes
WITH e AS (SELECT user_id, epoch_ms(ts) AS t FROM log_events WHERE trim(user_id) <> '' AND ts IS NOT NULL),
w AS (SELECT user_id, time_bucket(INTERVAL 15 MINUTE, t) - INTERVAL (15 * k) MINUTE AS window_start
      FROM e, range(0, 4) AS r(k))
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM w GROUP BY 1
