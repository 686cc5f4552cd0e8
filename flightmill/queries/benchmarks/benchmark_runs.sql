-- The eligible runs of each configuration's newest batch.
SELECT * FROM run_records
WHERE status = 'ok' AND started_at >= TIMESTAMP '2025-03-01' AND env IN ('local', 'yarn')
  AND NOT starts_with(batch_id, 'esperimento')
  AND regexp_full_match(dataset, 'flights_(1|20|50|70|cleaned|x2|x5)')
QUALIFY batch_id = first_value(batch_id) OVER (
    PARTITION BY env, tool, job, dataset ORDER BY started_at DESC, run_id DESC)
