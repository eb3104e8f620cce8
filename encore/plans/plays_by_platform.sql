-- distinct plays and listeners per device platform
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong')
SELECT CASE WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad') THEN 'iOS'
            WHEN contains(user_agent, 'Macintosh') THEN 'Mac'
            WHEN contains(user_agent, 'Windows') THEN 'Windows'
            WHEN contains(user_agent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform,
       count(*) AS plays, count(DISTINCT CASE WHEN trim(user_id) <> '' THEN user_id END) AS listeners
FROM p GROUP BY 1
