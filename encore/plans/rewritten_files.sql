-- files listed with two or more distinct modification times
SELECT file_path, count(DISTINCT modified_at) AS versions, min(modified_at) AS first_modified,
       max(modified_at) AS last_modified, arg_max(size_bytes, modified_at) AS last_size
FROM file_arrivals GROUP BY file_path HAVING count(DISTINCT modified_at) >= 2
