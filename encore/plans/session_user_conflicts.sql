-- session ids carrying two or more distinct user ids
WITH u AS (SELECT DISTINCT session_id, trim(user_id) AS u FROM log_events WHERE trim(user_id) <> '')
SELECT session_id, count(*) AS users, list_sort(list(TRY_CAST(u AS INTEGER))) AS user_ids FROM u GROUP BY 1 HAVING count(*) >= 2
