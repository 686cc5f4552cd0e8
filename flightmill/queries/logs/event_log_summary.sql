WITH runs AS (
    SELECT run_id,
           (last(stamp ORDER BY line_no) FILTER (kind = 'ApplicationEnd')
            - last(stamp ORDER BY line_no) FILTER (kind = 'ApplicationStart')) / 1000
               AS engine_seconds,
           count(DISTINCT job_id) FILTER (kind IN ('JobStart', 'JobEnd')) AS n_jobs
    FROM {{log_events}}
    GROUP BY run_id
)
SELECT run_id, engine_seconds, n_jobs, count(line_no) AS n_stages,
       coalesce(sum(tasks), 0)::BIGINT AS n_tasks,
       coalesce(sum(input_bytes), 0) AS input_bytes_read,
       coalesce(sum(shuffle_read_bytes), 0) AS shuffle_read_bytes,
       coalesce(sum(shuffle_write_bytes), 0) AS shuffle_write_bytes,
       coalesce(sum(executor_run_ms), 0) / 1000 AS executor_run_seconds,
       coalesce(sum(gc_ms), 0) / 1000 AS gc_seconds
FROM runs LEFT JOIN {{event_log_stages}} USING (run_id)
GROUP BY ALL
