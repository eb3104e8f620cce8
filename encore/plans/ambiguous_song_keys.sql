-- artist-and-title pairs matching two or more song ids
SELECT artist_name, title, list_sort(list_distinct(list(song_id))) AS song_ids, count(*) AS record_count
FROM song_records WHERE artist_name IS NOT NULL AND title IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2
