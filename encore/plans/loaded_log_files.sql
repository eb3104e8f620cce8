-- the last delivered version of every log file in the staging types
WITH e AS (SELECT CAST(body AS JSON) AS b FROM log_deliveries
           WHERE (file_path, modified_at) IN (SELECT (file_path, max(modified_at)) FROM log_deliveries GROUP BY file_path))
SELECT b->>'artist' AS artist, b->>'auth' AS auth, b->>'firstName' AS first_name, b->>'gender' AS gender,
       CAST(b->>'itemInSession' AS INTEGER) AS item_in_session, b->>'lastName' AS last_name,
       CAST(trunc(CAST(b->>'length' AS DOUBLE)) AS DECIMAL(18,0)) AS length, b->>'level' AS level, b->>'location' AS location,
       b->>'method' AS method, b->>'page' AS page, CAST(b->>'registration' AS BIGINT) AS registration,
       CAST(b->>'sessionId' AS INTEGER) AS session_id, b->>'song' AS song, CAST(b->>'status' AS INTEGER) AS status,
       epoch_ms(CAST(b->>'ts' AS BIGINT)) AS ts, b->>'userAgent' AS user_agent, CAST(nullif(trim(b->>'userId'), '') AS INTEGER) AS user_id
FROM e
