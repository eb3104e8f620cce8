-- artists dimension: one row per catalogue record, coordinates truncated to whole degrees
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_records
