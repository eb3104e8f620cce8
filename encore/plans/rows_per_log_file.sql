-- rows of each log file
SELECT log_file, count(*) AS staged_rows FROM log_events GROUP BY log_file
