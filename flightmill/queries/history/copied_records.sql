-- The runs in the record files that are whole JSON objects.
WITH documents AS MATERIALIZED (
    SELECT run_id, content AS j FROM run_files
    WHERE file_name = 'record.json' AND json_valid(content) AND regexp_matches(content, '^\s*\{')
)
SELECT run_id, j ->> 'batch_id' AS batch_id,
       try_cast(j ->> 'timestamp' AS TIMESTAMP) AS started_at,
       j ->> 'env' AS env, j ->> 'tool' AS tool, j ->> 'job' AS job, j ->> 'dataset' AS dataset,
       try_cast(j ->> 'repetition' AS INT) AS repetition,
       j ->> 'status' AS status,
       try_cast(j ->> 'return_code' AS INT) AS return_code,
       try_cast(j ->> 'wall_seconds' AS DOUBLE) AS wall_seconds,
       try_cast(j ->> 'engine_seconds' AS DOUBLE) AS engine_seconds,
       try_cast(j ->> 'input_bytes' AS BIGINT) AS input_bytes,
       input_bytes / 1048576 AS input_mib,
       try_cast(j ->> 'output_rows' AS BIGINT) AS output_rows,
       try_cast(j ->> 'shuffle_write_bytes' AS DOUBLE) AS shuffle_write_bytes,
       try_cast(j ->> 'hdfs_read_bytes' AS BIGINT) AS hdfs_read_bytes,
       j ->> 'git_commit' AS git_commit
FROM documents
