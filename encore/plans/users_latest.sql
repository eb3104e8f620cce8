-- one row per user from the user's latest play (ties by level, names, gender; NULL lowest)
WITH p AS (SELECT TRY_CAST(trim(user_id) AS INTEGER) AS uid, * FROM log_events WHERE page = 'NextSong' AND trim(user_id) <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn FROM p)
SELECT uid AS user_id, first_name, last_name, gender, level FROM r WHERE rn = 1
