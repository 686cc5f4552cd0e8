WITH taken AS (
    SELECT *, ends_with(dataset, '-8c') AS narrow,
           regexp_replace(dataset, '-8c$', '') AS base_dataset
    FROM run_records
    WHERE batch_id = 'esperimento-dest' AND status = 'ok'
), sizes AS (
    SELECT base_dataset, narrow, last(input_bytes ORDER BY started_at, run_id) AS size
    FROM taken WHERE input_bytes IS NOT NULL
    GROUP BY ALL
), arms AS (
    SELECT base_dataset, job, tool, narrow, size, count(*) AS runs, avg(wall_seconds) AS wall,
           stddev_samp(wall_seconds) AS spread, avg(engine_seconds) AS engine
    FROM taken LEFT JOIN sizes USING (base_dataset, narrow)
    GROUP BY ALL
), pairs AS (
    SELECT base_dataset, job, tool, f.runs AS full_runs, n.runs AS narrow_runs,
           f.wall AS full_wall_mean, f.spread AS full_wall_std,
           n.wall AS narrow_wall_mean, n.spread AS narrow_wall_std,
           100 * (n.wall - f.wall) / nullif(f.wall, 0) AS wall_change,
           100 * (n.engine - f.engine) / nullif(f.engine, 0) AS engine_change,
           100 * (n.size - f.size) / nullif(f.size, 0) AS size_change
    FROM arms f JOIN arms n USING (base_dataset, job, tool)
    WHERE n.narrow AND NOT f.narrow
)
SELECT *, avg(wall_change) OVER same AS dataset_mean_change,
       min(wall_change) OVER same AS dataset_min_change,
       max(wall_change) OVER same AS dataset_max_change
FROM pairs
WINDOW same AS (PARTITION BY base_dataset)
