-- fact rows left-joined to songs and artists
WITH f AS (SELECT epoch_ms(e.ts) AS start_time, CAST(coalesce(TRY_CAST(NULLIF(trim(e.user_id), '') AS INTEGER), -1) AS INTEGER) AS user_id,
                  s.song_id, s.artist_id
           FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title)
SELECT f.start_time, f.user_id, f.song_id, f.artist_id, so.title, CAST(trunc(so.duration) AS DECIMAL(18,0)) AS duration, ar.artist_name
FROM f LEFT JOIN song_records so ON f.song_id = so.song_id LEFT JOIN song_records ar ON f.artist_id = ar.artist_id
