SELECT run_id, batch_id, started_at, env, tool, job, dataset, repetition, wall_seconds,
       engine_seconds, input_bytes
FROM run_records
WHERE env IN ('yarn', 'aws') AND job = 'job_2' AND tool IN ('spark-sql', 'hive')
  AND dataset IN ('flights_cleaned', 'flights_x2', 'flights_x5') AND status = 'ok'
  AND started_at >= TIMESTAMP '2025-03-01' AND NOT starts_with(batch_id, 'esperimento')
