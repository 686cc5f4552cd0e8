WITH from_events AS (
    SELECT s.*, r.tool, r.wall_seconds, r.query_seconds, r.hdfs_read_bytes, r.hdfs_write_bytes
    FROM run_records r JOIN {{event_log_summary}} s USING (run_id)
    WHERE tool <> 'hive'
), from_console AS (
    SELECT s.*, s.n_stages AS n_jobs, r.tool, r.wall_seconds, r.n_tasks, r.input_bytes_read,
           r.shuffle_read_bytes, r.shuffle_write_bytes, r.executor_run_seconds, r.gc_seconds
    FROM run_records r JOIN {{mapreduce_log_summary}} s USING (run_id)
    WHERE tool = 'hive'
), logged AS (
    FROM from_events UNION ALL BY NAME FROM from_console
), records AS (
    SELECT *, true AS from_logs FROM logged
    UNION ALL BY NAME
    SELECT *, false AS from_logs FROM run_records ANTI JOIN logged USING (run_id)
), timed AS (
    SELECT *, round(engine_seconds::DECIMAL(30, 9), 3) AS engine FROM records
)
SELECT run_id, tool, from_logs, wall_seconds, engine::DOUBLE AS engine_seconds,
       round(wall_seconds::DECIMAL(30, 9) - engine, 3)::DOUBLE AS overhead_seconds,
       query_seconds, n_jobs, n_stages, n_tasks, input_bytes_read, shuffle_read_bytes,
       shuffle_write_bytes, executor_run_seconds, gc_seconds, hdfs_read_bytes, hdfs_write_bytes
FROM timed
