-- song ids used for records with different attributes
WITH v AS (SELECT DISTINCT song_id, title, artist_id, duration, year FROM song_records WHERE song_id IS NOT NULL)
SELECT song_id, count(*) AS variant_count, list_sort(list_distinct(list(title))) AS titles FROM v GROUP BY song_id HAVING count(*) >= 2
