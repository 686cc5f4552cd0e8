WITH lines AS (
    SELECT *, NOT {{is_noise}} AND regexp_matches(lower(line), 'error|exception') AS is_error
    FROM run_log_lines
)
SELECT run_id, tool, return_code, count(line_no) > 0 AS has_log,
       count(*) FILTER (is_error) AS error_lines,
       arg_max(line, line_no) FILTER (is_error) AS last_error
FROM run_records LEFT JOIN lines USING (run_id)
WHERE status <> 'ok'
GROUP BY run_id, tool, return_code
