-- users and events per upgrade/downgrade page and users who later submitted
WITH e AS (SELECT user_id, page, ts FROM log_events WHERE trim(user_id) <> '' AND page IN ('Upgrade', 'Submit Upgrade', 'Downgrade', 'Submit Downgrade')),
pages AS (SELECT * FROM (VALUES ('Upgrade', 'Submit Upgrade'), ('Submit Upgrade', NULL), ('Downgrade', 'Submit Downgrade'), ('Submit Downgrade', NULL)) t(page, submit)),
agg AS (SELECT page, count(DISTINCT user_id) AS users, count(*) AS events FROM e GROUP BY page),
reach AS (SELECT a.page, count(DISTINCT a.user_id) AS n FROM e a JOIN pages p ON a.page = p.page
          JOIN e b ON b.user_id = a.user_id AND b.page = p.submit AND b.ts > a.ts GROUP BY a.page)
SELECT p.page, coalesce(agg.users, 0) AS users, coalesce(agg.events, 0) AS events,
       CASE WHEN p.submit IS NOT NULL THEN coalesce(reach.n, 0) END AS users_reached_after
FROM pages p LEFT JOIN agg USING (page) LEFT JOIN reach USING (page)
