-- distinct files under the prefix log_data/2018/12/ with their newest listing
SELECT file_path, max(modified_at) AS modified_at, arg_max(size_bytes, modified_at) AS size_bytes
FROM file_arrivals WHERE starts_with(file_path, 'log_data/2018/12/') GROUP BY file_path
