-- per session: user, time span, events, plays and seconds listened
WITH e AS (SELECT DISTINCT * FROM log_events WHERE ts IS NOT NULL)
SELECT session_id,
       min(CASE WHEN trim(user_id) <> '' THEN TRY_CAST(trim(user_id) AS INTEGER) END) AS user_id,
       epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(CAST(sum(CAST(length AS DECIMAL(38,9))) FILTER (WHERE page = 'NextSong') AS DOUBLE), 0) AS listened_seconds
FROM e GROUP BY session_id
