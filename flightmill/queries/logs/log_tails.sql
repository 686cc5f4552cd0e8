SELECT run_id, line_no, line
FROM run_log_lines
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) <= 60
