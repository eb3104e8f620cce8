-- staged rows of log files listed after 2018-12-15 00:00:00 UTC
WITH f AS (SELECT DISTINCT file_path FROM file_arrivals WHERE modified_at > TIMESTAMPTZ '2018-12-15 00:00:00+00')
SELECT log_file, artist, auth, first_name, gender, item_in_session, last_name,
       CAST(trunc(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       registration, session_id, song, status, epoch_ms(ts) AS ts, user_agent,
       TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER) AS user_id
FROM log_events WHERE log_file IN (SELECT file_path FROM f)
