SELECT run_id, env, tool, job, dataset, started_at, wall_seconds,
       count(*) OVER same AS runs, avg(wall_seconds) OVER same AS wall_mean
FROM run_records
WHERE status = 'ok'
WINDOW same AS (PARTITION BY env, tool, job, dataset)
QUALIFY runs > 1
