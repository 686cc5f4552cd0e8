WITH taken AS (
    SELECT *, false AS imported FROM {{benchmark_runs}}
    UNION ALL BY NAME
    SELECT *, true AS imported FROM imported_timings
)
SELECT env, tool, job, dataset, imported, count(*) AS repetitions,
       avg(t.wall_seconds) AS wall_seconds, avg(t.engine_seconds) AS engine_seconds,
       avg(t.wall_seconds - t.engine_seconds) AS overhead_seconds,
       100 * overhead_seconds / nullif(avg(t.wall_seconds), 0) AS overhead_percent,
       avg(input_bytes) AS input_bytes, avg(output_rows) AS output_rows,
       avg(n_jobs) AS n_jobs, avg(n_stages) AS n_stages, avg(n_tasks) AS n_tasks,
       avg(shuffle_read_bytes) AS shuffle_read_bytes,
       avg(shuffle_write_bytes) AS shuffle_write_bytes,
       avg(input_bytes_read) AS input_bytes_read,
       avg(hdfs_read_bytes) AS hdfs_read_bytes, avg(hdfs_write_bytes) AS hdfs_write_bytes,
       avg(executor_run_seconds) AS executor_run_seconds, avg(gc_seconds) AS gc_seconds
FROM taken t
GROUP BY env, tool, job, dataset, imported
