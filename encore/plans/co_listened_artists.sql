-- artist pairs sharing at least five listeners, with the Jaccard index of their listener sets
WITH l AS (SELECT DISTINCT TRY_CAST(trim(e.user_id) AS INTEGER) AS u, s.artist_id FROM log_events e
           JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
           WHERE e.page = 'NextSong' AND trim(e.user_id) <> '' AND s.artist_id IS NOT NULL),
n AS (SELECT artist_id, count(*) AS n FROM l GROUP BY 1),
p AS (SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_listeners
      FROM l a JOIN l b ON a.u = b.u AND a.artist_id < b.artist_id GROUP BY 1, 2)
SELECT artist_a, artist_b, shared_listeners, shared_listeners / (na.n + nb.n - shared_listeners) AS jaccard
FROM p JOIN n na ON na.artist_id = artist_a JOIN n nb ON nb.artist_id = artist_b WHERE shared_listeners >= 5
