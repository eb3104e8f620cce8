-- files first listed more than two days after the date in their name
WITH a AS (SELECT file_path, TRY_CAST(NULLIF(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS file_date, modified_at FROM file_arrivals),
g AS (SELECT file_path, file_date, min(modified_at) AS first_seen, count(*) AS listings FROM a WHERE file_date IS NOT NULL GROUP BY 1, 2)
SELECT file_path, file_date, first_seen,
       CAST(floor((epoch_us(first_seen) - epoch_us(CAST(file_date AS TIMESTAMP))) / 3600000000) AS BIGINT) AS hours_late, listings
FROM g WHERE epoch_us(first_seen) - epoch_us(CAST(file_date AS TIMESTAMP)) > 2 * 86400000000
