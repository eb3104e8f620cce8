-- played songs whose matching song ids differ between the catalogue before 2018-12-15 and the latest one
WITH d AS (SELECT song_file, modified_at, CAST(body AS JSON) AS b FROM song_deliveries),
o AS (SELECT b FROM d WHERE (song_file, modified_at) IN
        (SELECT (song_file, max(modified_at)) FROM d WHERE modified_at < TIMESTAMPTZ '2018-12-15 00:00:00+00' GROUP BY song_file)),
n AS (SELECT b FROM d WHERE (song_file, modified_at) IN (SELECT (song_file, max(modified_at)) FROM d GROUP BY song_file)),
e AS (SELECT artist, song, count(*) AS events FROM log_events WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL),
oi AS (SELECT b->>'artist_name' AS artist, b->>'title' AS song, list(b->>'song_id' ORDER BY b->>'song_id') AS ids FROM o GROUP BY ALL),
ni AS (SELECT b->>'artist_name' AS artist, b->>'title' AS song, list(b->>'song_id' ORDER BY b->>'song_id') AS ids FROM n GROUP BY ALL)
SELECT artist, song, events, coalesce(oi.ids, []) AS old_song_ids, coalesce(ni.ids, []) AS new_song_ids
FROM e LEFT JOIN oi USING (artist, song) LEFT JOIN ni USING (artist, song)
WHERE coalesce(oi.ids, []) <> coalesce(ni.ids, [])
