SELECT DISTINCT ON (env, tool, job, dataset)
       env, tool, job, dataset, run_id, batch_id, started_at, status, wall_seconds, output_rows,
       output_path, git_commit
FROM run_records
ORDER BY started_at DESC, run_id DESC
