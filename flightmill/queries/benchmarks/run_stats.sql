SELECT env, tool, job, dataset, {{dataset_percent}} AS dataset_percent, count(*) AS runs,
       avg(wall_seconds) AS wall_mean, coalesce(stddev_samp(wall_seconds), 0) AS wall_std,
       min(wall_seconds) AS wall_min, max(wall_seconds) AS wall_max,
       avg(engine_seconds) AS engine_mean, avg(wall_seconds - engine_seconds) AS overhead_mean,
       avg(input_bytes / 1048576) AS input_mib,
       input_mib / nullif(wall_mean, 0) AS throughput_mib_s
FROM {{successful_runs}}
GROUP BY env, tool, job, dataset
