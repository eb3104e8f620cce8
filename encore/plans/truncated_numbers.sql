-- durations and coordinates truncated toward zero
SELECT song_id, duration, CAST(trunc(duration) AS DECIMAL(18,0)) AS duration_whole,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS latitude_whole, CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude_whole
FROM song_records
