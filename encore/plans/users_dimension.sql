-- users dimension: one row per play event, no deduplication
SELECT TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER) AS user_id,
       first_name, last_name, gender, level
FROM log_events
WHERE page = 'NextSong'
