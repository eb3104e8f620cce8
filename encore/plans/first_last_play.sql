-- each user's first and last play with the song played
WITH p AS (SELECT TRY_CAST(trim(user_id) AS INTEGER) AS uid, ts, artist, song FROM log_events
           WHERE page = 'NextSong' AND trim(user_id) <> '' AND ts IS NOT NULL)
SELECT uid AS user_id, epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play,
       first(artist ORDER BY ts, artist NULLS FIRST, song NULLS FIRST) AS first_artist,
       first(song ORDER BY ts, artist NULLS FIRST, song NULLS FIRST) AS first_song,
       first(artist ORDER BY ts DESC, artist DESC NULLS LAST, song DESC NULLS LAST) AS last_artist,
       first(song ORDER BY ts DESC, artist DESC NULLS LAST, song DESC NULLS LAST) AS last_song
FROM p GROUP BY uid
