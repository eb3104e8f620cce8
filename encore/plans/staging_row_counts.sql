-- rows appended to the two staging tables
SELECT * FROM (VALUES ('log_events_staging', (SELECT count(*) FROM log_events)), ('songs_staging', (SELECT count(*) FROM song_records))) AS t(table_name, rows_added)
