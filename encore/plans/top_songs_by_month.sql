-- ten most played (artist, song) pairs per month
WITH p AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
c AS (SELECT strftime(epoch_ms(ts), '%Y-%m') AS month, artist, song, count(*) AS plays FROM p GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY plays DESC, artist, song) AS rk FROM c)
SELECT month, CAST(rk AS INTEGER) AS rank, artist, song, plays FROM r WHERE rk <= 10
