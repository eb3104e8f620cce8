-- text user ids as int, and whether present text failed to convert
SELECT user_id, TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER) AS user_id_int,
       NULLIF(trim(user_id), '') IS NOT NULL AND TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER) IS NULL AS bad
FROM log_events
