-- rows that differ between the first and the last version of each re-written log file, and its rows in the fact
WITH v AS (SELECT file_path, min(modified_at) AS first_at, max(modified_at) AS last_at, count(DISTINCT modified_at) AS versions
           FROM log_deliveries GROUP BY ALL HAVING versions > 1),
r AS (SELECT d.file_path, d.modified_at = v.first_at AS is_first, b->>'artist' AS artist, b->>'song' AS song,
             concat_ws('|', coalesce(b->>'artist', '~'), coalesce(b->>'auth', '~'), coalesce(b->>'firstName', '~'), coalesce(b->>'gender', '~'),
                       coalesce(b->>'itemInSession', '~'), coalesce(b->>'lastName', '~'),
                       coalesce(CAST(trunc(CAST(b->>'length' AS DOUBLE)) AS VARCHAR), '~'), coalesce(b->>'level', '~'),
                       coalesce(b->>'location', '~'), coalesce(b->>'method', '~'), coalesce(b->>'page', '~'),
                       coalesce(b->>'registration', '~'), coalesce(b->>'sessionId', '~'), coalesce(b->>'song', '~'),
                       coalesce(b->>'status', '~'), coalesce(b->>'ts', '~'), coalesce(b->>'userAgent', '~'),
                       coalesce(nullif(trim(b->>'userId'), ''), '~')) AS whole_row
      FROM (SELECT *, CAST(body AS JSON) AS b FROM log_deliveries) d JOIN v USING (file_path)
      WHERE d.modified_at IN (v.first_at, v.last_at)),
c AS (SELECT file_path, whole_row, count(*) FILTER (is_first) AS x, count(*) FILTER (NOT is_first) AS y FROM r GROUP BY ALL),
k AS (SELECT artist_name, title, count(*) AS records FROM song_records GROUP BY ALL),
f AS (SELECT file_path, sum(coalesce(k.records, 1)) AS fact_rows
      FROM r LEFT JOIN k ON k.artist_name = r.artist AND k.title = r.song WHERE NOT is_first GROUP BY ALL)
SELECT file_path, versions, CAST(sum(x) AS BIGINT) AS rows_before, CAST(sum(y) AS BIGINT) AS rows_after,
       CAST(sum(greatest(x - y, 0)) AS BIGINT) AS rows_removed, CAST(sum(greatest(y - x, 0)) AS BIGINT) AS rows_added,
       CAST(any_value(coalesce(fact_rows, 0)) AS BIGINT) AS fact_rows
FROM c JOIN v USING (file_path) LEFT JOIN f USING (file_path) GROUP BY file_path, versions
