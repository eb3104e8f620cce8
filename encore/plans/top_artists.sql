-- twenty artists with most distinct plays, with listeners
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL),
c AS (SELECT artist, count(*) AS plays, count(DISTINCT CASE WHEN trim(user_id) <> '' THEN user_id END) AS listeners FROM p GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, artist, plays, listeners FROM r WHERE rk <= 20
