WITH runs AS (
    SELECT run_id,
           coalesce(list_distinct(list(job_id) FILTER (kind = 'JobStart')), []) AS started,
           coalesce(list_distinct(list(job_id) FILTER (kind = 'JobEnd')), []) AS ended,
           count(*) FILTER (kind = 'StageCompleted') AS stages_done,
           count(*) FILTER (kind = 'TaskEnd') AS tasks_done,
           count(*) FILTER (event IS NULL AND line <> '') AS bad_lines,
           count(*) FILTER (kind = 'ApplicationEnd') > 0 AS finished
    FROM {{log_events}}
    GROUP BY run_id
)
SELECT run_id, len(started) AS jobs_started,
       len(started) - len(list_intersect(started, ended)) AS jobs_open,
       stages_done, tasks_done, bad_lines, finished
FROM runs
