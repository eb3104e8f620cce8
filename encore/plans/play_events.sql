-- log events whose page is exactly NextSong
SELECT * FROM log_events WHERE page = 'NextSong'
