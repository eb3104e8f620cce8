-- artist ids whose records disagree on name, location or coordinates
WITH v AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records WHERE artist_id IS NOT NULL)
SELECT artist_id, count(*) AS variant_count, list_sort(list_distinct(list(artist_name))) AS names FROM v GROUP BY artist_id HAVING count(*) >= 2
