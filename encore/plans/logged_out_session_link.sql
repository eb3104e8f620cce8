-- sessions whose logged-out events belong to exactly one identified user
SELECT session_id, TRY_CAST(min(CASE WHEN trim(user_id) <> '' THEN trim(user_id) END) AS INTEGER) AS user_id,
       count(*) FILTER (WHERE trim(user_id) = '') AS linked_events
FROM log_events GROUP BY session_id
HAVING count(*) FILTER (WHERE trim(user_id) = '') > 0
   AND count(DISTINCT CASE WHEN trim(user_id) <> '' THEN trim(user_id) END) = 1
