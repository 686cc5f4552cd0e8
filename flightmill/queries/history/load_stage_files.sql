WITH documents AS MATERIALIZED (
    SELECT run_id, content FROM run_files WHERE file_name = 'stages.json' AND json_valid(content)
), arrays AS (
    SELECT run_id, json_extract(content, '$[*]') AS stages
    FROM documents
    WHERE json_type(content) = 'ARRAY' AND list_distinct(json_type(content, '$[*]')) = ['OBJECT']
)
SELECT run_id, position, j ->> 'stage_id' AS stage_id, j ->> 'name' AS name,
       try_cast(j ->> 'start_s' AS DOUBLE) AS start_s,
       try_cast(j ->> 'end_s' AS DOUBLE) AS end_s,
       try_cast(j ->> 'duration_s' AS DOUBLE) AS duration_s,
       try_cast(j ->> 'job_id' AS BIGINT) AS job_id,
       try_cast(j ->> 'tasks' AS BIGINT) AS tasks,
       try_cast(j ->> 'input_bytes' AS DOUBLE) AS input_bytes,
       try_cast(j ->> 'input_records' AS DOUBLE) AS input_records,
       try_cast(j ->> 'output_bytes' AS DOUBLE) AS output_bytes,
       try_cast(j ->> 'shuffle_write_bytes' AS DOUBLE) AS shuffle_write_bytes,
       try_cast(j ->> 'shuffle_write_records' AS DOUBLE) AS shuffle_write_records,
       try_cast(j ->> 'shuffle_read_bytes' AS DOUBLE) AS shuffle_read_bytes,
       try_cast(j ->> 'executor_run_ms' AS DOUBLE) AS executor_run_ms,
       try_cast(j ->> 'gc_ms' AS DOUBLE) AS gc_ms,
       try_cast(j ->> 'mappers' AS BIGINT) AS mappers,
       try_cast(j ->> 'reducers' AS BIGINT) AS reducers,
       try_cast(j ->> 'hdfs_read_bytes' AS BIGINT) AS hdfs_read_bytes,
       try_cast(j ->> 'hdfs_write_bytes' AS BIGINT) AS hdfs_write_bytes,
       j ->> 'status' AS status
FROM (SELECT run_id, generate_subscripts(stages, 1)::INT AS position, unnest(stages) AS j
      FROM arrays)
