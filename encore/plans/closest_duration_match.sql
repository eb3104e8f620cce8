-- each play with the exact catalogue match whose duration is closest to the played length
WITH p AS (SELECT row_number() OVER () AS pid, * FROM log_events WHERE page = 'NextSong'),
j AS (SELECT p.pid, p.ts, p.user_id, p.session_id, p.item_in_session, s.song_id, s.artist_id, s.duration - p.length AS d
      FROM p LEFT JOIN (SELECT * FROM song_records WHERE song_id IS NOT NULL) s ON p.artist = s.artist_name AND p.song = s.title),
r AS (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY coalesce(abs(d), 'inf'::DOUBLE), song_id) AS rn FROM j)
SELECT epoch_ms(ts) AS start_time, TRY_CAST(NULLIF(trim(user_id), '') AS INTEGER) AS user_id, session_id, item_in_session,
       song_id, artist_id, d AS length_diff
FROM r WHERE rn = 1
