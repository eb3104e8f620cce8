-- artist and song texts of plays the catalogue does not match
WITH k AS (SELECT DISTINCT artist_name, title FROM song_records)
SELECT e.artist, e.song, count(*) AS plays, count(DISTINCT CASE WHEN trim(e.user_id) <> '' THEN e.user_id END) AS listeners
FROM log_events e LEFT JOIN k ON e.artist = k.artist_name AND e.song = k.title
WHERE e.page = 'NextSong' AND k.artist_name IS NULL
GROUP BY 1, 2
