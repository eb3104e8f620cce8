-- key values held by two or more rows of users, songs, artists and time
WITH u AS (SELECT TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER) AS k FROM log_events WHERE page = 'NextSong')
SELECT 'users' AS table_name, CAST(k AS VARCHAR) AS key_value, count(*) AS occurrences FROM u WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*) FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*) FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'time', strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM log_events WHERE ts IS NOT NULL GROUP BY ts HAVING count(*) > 1
