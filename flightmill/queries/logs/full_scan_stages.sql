SELECT run_id, row_number() OVER (run ORDER BY start_s, line_no)::INT AS scan_no,
       count(*) OVER run AS scans, line_no, stage_id, start_s, duration_s, s.input_bytes
FROM {{event_log_stages}} s JOIN run_records r USING (run_id)
WHERE s.input_bytes > r.input_bytes / 2
WINDOW run AS (PARTITION BY run_id)
