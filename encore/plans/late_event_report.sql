-- log files holding events dated before the file's own date
WITH e AS (SELECT log_file, TRY_CAST(NULLIF(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS file_date,
                  CAST(epoch_ms(ts) AS DATE) AS ed FROM log_events)
SELECT log_file, file_date, count(*) FILTER (WHERE ed < file_date) AS late_rows, count(*) AS total_rows,
       CAST(max(file_date - ed) FILTER (WHERE ed < file_date) AS INTEGER) AS max_days_late
FROM e GROUP BY 1, 2 HAVING count(*) FILTER (WHERE ed < file_date) > 0
