SELECT env, tool, job, dataset, dataset_percent, runs, wall_mean, wall_std
FROM {{run_stats}}
QUALIFY dataset_percent = max(dataset_percent) OVER (PARTITION BY env, job)
