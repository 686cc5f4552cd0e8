WITH statements AS (
    SELECT run_id, CASE WHEN shape IS NULL THEN try_cast(replace(regexp_extract(
               line, 'rows? (affected|selected) \((\d+[.,]\d+) seconds\)', 2), ',', '.') AS DOUBLE)
           END AS seconds
    FROM {{shaped_console_lines}}
    WHERE contains(run_id, '-hive-')
), runs AS (
    SELECT run_id, sum(seconds) AS engine_seconds, max(seconds) AS query_seconds
    FROM statements
    GROUP BY run_id
)
SELECT run_id, engine_seconds, query_seconds, count(stage_id) AS n_stages,
       coalesce(sum(hdfs_read_bytes), 0)::BIGINT AS hdfs_read_bytes,
       coalesce(sum(hdfs_write_bytes), 0)::BIGINT AS hdfs_write_bytes
FROM runs LEFT JOIN {{mapreduce_log_stages}} USING (run_id)
GROUP BY ALL
