-- sessions whose event positions disagree with their timestamps
WITH e AS (SELECT DISTINCT * FROM log_events WHERE ts IS NOT NULL),
o AS (SELECT session_id, item_in_session, ts, lag(item_in_session) OVER w AS pi, lag(ts) OVER w AS pt
      FROM e WINDOW w AS (PARTITION BY session_id ORDER BY item_in_session, ts))
SELECT session_id, count(*) AS events,
       count(*) FILTER (WHERE pi IS NOT NULL AND (ts < pt OR item_in_session = pi)) AS inversions
FROM o GROUP BY 1 HAVING count(*) FILTER (WHERE pi IS NOT NULL AND (ts < pt OR item_in_session = pi)) > 0
