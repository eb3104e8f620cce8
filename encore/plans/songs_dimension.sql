-- songs dimension: one row per catalogue record, duration truncated to whole seconds
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(trunc(duration) AS DECIMAL(18,0)) AS duration
FROM song_records
