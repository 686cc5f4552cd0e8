WITH newest AS MATERIALIZED (
    SELECT * FROM run_records SEMI JOIN report_lines USING (batch_id, job, dataset, tool)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY env, tool, job, dataset
                               ORDER BY started_at DESC, run_id DESC) = 1
), current_lines AS MATERIALIZED (
    SELECT env AS batch_id, job, dataset, tool, line_no, line
    FROM newest JOIN report_lines USING (batch_id, job, dataset, tool)
), verdicts AS (
    -- Each environment's current outputs are compared as if they were one batch.
    WITH report_lines AS (SELECT * FROM current_lines)
    SELECT * RENAME (batch_id AS env) FROM {{verify_report_outputs}}
)
SELECT env, job, dataset, candidate, baseline_run_id, candidate_run_id,
       baseline_rows, candidate_rows, differences, passed
FROM verdicts
LEFT JOIN (SELECT env, job, dataset, run_id AS baseline_run_id
           FROM newest WHERE tool = 'spark-core')
    USING (env, job, dataset)
LEFT JOIN (SELECT env, job, dataset, tool AS candidate, run_id AS candidate_run_id FROM newest)
    USING (env, job, dataset, candidate)
