WITH logged AS (
    SELECT run_id, count(line_no) AS log_lines, arg_max(line, line_no) AS last_line,
           regexp_extract(run_id, '^(\d{8}-\d{6})-(local|yarn|aws)-(spark-core|spark-sql|hive)'
                                  || '-(job_\d)-(.+)-r(\d+)$',
                          ['stamp', 'env', 'tool', 'job', 'dataset', 'repetition']) AS id
    FROM (SELECT * FROM run_log_lines UNION ALL BY NAME SELECT run_id FROM event_log_lines)
    GROUP BY run_id
)
SELECT run_id, try_strptime(id.stamp, '%Y%m%d-%H%M%S') AS started_at,
       nullif(id.env, '') AS env, nullif(id.tool, '') AS tool, nullif(id.job, '') AS job,
       nullif(id.dataset, '') AS dataset, try_cast(id.repetition AS INT) AS repetition,
       log_lines, last_line
FROM logged ANTI JOIN run_records USING (run_id)
