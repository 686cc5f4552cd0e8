WITH incoming AS {{copied_records}},
merged AS (
    SELECT *, CASE WHEN run_id IN (SELECT run_id FROM run_records) THEN 'replaced' ELSE 'added' END
                  AS action
    FROM incoming
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM run_records ANTI JOIN incoming USING (run_id)
)
SELECT run_id, action, batch_id, started_at, env, tool, job, dataset, status, wall_seconds,
       engine_seconds, input_bytes, git_commit
FROM merged
