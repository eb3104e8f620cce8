-- raw log lines of files under log_data/2018/11/
SELECT * FROM log_lines WHERE starts_with(file_path, 'log_data/2018/11/')
