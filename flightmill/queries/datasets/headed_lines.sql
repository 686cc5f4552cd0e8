-- Data set lines beside the first line of their file.
SELECT *, first_value(line) OVER (PARTITION BY dataset, file_name ORDER BY line_no) AS header
FROM dataset_lines
