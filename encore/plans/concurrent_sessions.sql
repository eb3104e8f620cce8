-- users who play in several sessions at once: the peak, when it was first reached, and the time with two or more
WITH p AS (SELECT DISTINCT CAST(trim(user_id) AS INTEGER) AS u, session_id AS s, ts AS a, ts + CAST(trunc(length) AS BIGINT) * 1000 AS b
           FROM log_events WHERE page = 'NextSong' AND trim(user_id) <> '' AND ts IS NOT NULL AND trunc(length) >= 1),
e AS (SELECT u, a AS t FROM p UNION SELECT u, b FROM p),
i AS (SELECT u, t, lead(t) OVER (PARTITION BY u ORDER BY t) AS next_t FROM e),
c AS (SELECT i.u, i.t, i.next_t, count(DISTINCT p.s) AS n FROM i JOIN p ON p.u = i.u AND p.a <= i.t AND i.t < p.b GROUP BY ALL),
m AS (SELECT u, max(n) AS peak FROM c GROUP BY u HAVING peak >= 2)
SELECT u AS user_id, peak AS peak_sessions, epoch_ms(min(t) FILTER (n = peak)) AS peak_at,
       sum(next_t - t) FILTER (n >= 2) / 1000.0 AS shared_seconds
FROM c JOIN m USING (u) GROUP BY u, peak
