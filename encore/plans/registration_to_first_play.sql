-- time from registration to first play per user
WITH p AS (SELECT TRY_CAST(trim(user_id) AS INTEGER) AS uid, ts, registration FROM log_events
           WHERE page = 'NextSong' AND trim(user_id) <> '' AND ts IS NOT NULL AND registration IS NOT NULL)
SELECT uid AS user_id, epoch_ms(min(registration)) AS registered_at, epoch_ms(min(ts)) AS first_play,
       (min(ts) - min(registration)) / 86400000.0 AS days_to_first_play, count(DISTINCT registration) AS registration_values
FROM p GROUP BY uid
