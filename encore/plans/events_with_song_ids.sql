-- every log event with the ids of each catalogue row equal on artist and title
SELECT e.*, s.song_id, s.artist_id FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
