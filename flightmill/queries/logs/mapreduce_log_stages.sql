WITH stages AS (
    SELECT run_id, stage_id,
           arg_max(launch, line_no) FILTER (shape = 1) AS launch,
           epoch_ms(arg_min(moment, line_no) FILTER (shape = 2)) AS first_ms,
           epoch_ms(arg_max(moment, line_no) FILTER (shape = 2)) AS last_ms,
           arg_max(totals, line_no) FILTER (shape = 3) AS totals
    FROM {{shaped_console_lines}}
    WHERE shape IS NOT NULL
    GROUP BY run_id, stage_id
), timed AS (
    SELECT *, min(first_ms) OVER (PARTITION BY run_id) AS zero FROM stages
)
SELECT run_id, stage_id, launch.mappers::BIGINT AS mappers, launch.reducers::BIGINT AS reducers,
       coalesce((first_ms - zero) / 1000, 0) AS start_s,
       coalesce((last_ms - zero) / 1000, 0) AS end_s,
       end_s - start_s AS duration_s,
       coalesce(totals.bytes_in::BIGINT, 0) AS hdfs_read_bytes,
       coalesce(totals.bytes_out::BIGINT, 0) AS hdfs_write_bytes,
       coalesce(totals.status, '') AS status
FROM timed
