-- catalogue records in the staging types
SELECT num_songs, artist_id,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, artist_name, song_id, title,
       CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, year
FROM song_records
