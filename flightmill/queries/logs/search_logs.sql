SELECT run_id, line_no, line
FROM run_log_lines
WHERE NOT {{is_noise}} AND contains(lower(line), 'error')
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) <= 500
