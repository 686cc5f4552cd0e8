WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS age FROM run_records
)
SELECT batch_id, count(*) AS runs, count(*) FILTER (status = 'ok') AS ok_runs,
       min(started_at) AS first_start, arg_min(run_id, age) AS last_run_id,
       arg_min(started_at + to_milliseconds(round(1000 * wall_seconds::DECIMAL(18, 6))), age)
           AS finished_at,
       min(age) = 1 AS newest
FROM ranked
GROUP BY batch_id
