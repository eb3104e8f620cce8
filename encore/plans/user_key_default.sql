-- user id as int, -1 when missing
SELECT user_id, CAST(coalesce(TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER), -1) AS INTEGER) AS user_key FROM log_events
