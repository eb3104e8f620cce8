-- catalogue song ids that no play matches exactly
WITH pairs AS (SELECT DISTINCT artist, song FROM log_events WHERE page = 'NextSong'),
played AS (SELECT DISTINCT s.song_id FROM song_records s JOIN pairs p ON s.artist_name = p.artist AND s.title = p.song WHERE s.song_id IS NOT NULL)
SELECT song_id, min(title) AS title, min(artist_name) AS artist_name, count(*) AS records
FROM song_records WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM played)
GROUP BY song_id
