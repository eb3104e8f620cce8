-- log events in the staging types
SELECT artist, auth, first_name, gender, item_in_session, last_name,
       CAST(trunc(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       registration, session_id, song, status, epoch_ms(ts) AS ts, user_agent,
       TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER) AS user_id
FROM log_events
