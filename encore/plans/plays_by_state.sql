-- distinct plays and listeners per two-letter state code of the location
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND location IS NOT NULL AND contains(location, ',')),
x AS (SELECT user_id, unnest(list_distinct(list_filter(string_split(trim(regexp_extract(location, ',([^,]*)$', 1)), '-'),
                                                       lambda c: regexp_full_match(c, '[A-Z]{2}')))) AS state FROM p)
SELECT state, count(*) AS plays, count(DISTINCT CASE WHEN trim(user_id) <> '' THEN user_id END) AS listeners FROM x GROUP BY 1
