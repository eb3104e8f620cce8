-- songs dimension with durations kept to five decimal places
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(round(CAST(duration AS DECIMAL(38,9)), 5) AS DECIMAL(18,5)) AS duration
FROM song_records
