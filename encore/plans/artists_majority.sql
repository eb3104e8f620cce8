-- one row per artist id from the attribute set most records carry
WITH c AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, count(*) AS n
           FROM song_records GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, artist_name NULLS FIRST, artist_location NULLS FIRST,
        artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn FROM c)
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS latitude, CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM r WHERE rn = 1
