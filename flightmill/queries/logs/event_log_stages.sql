WITH events AS MATERIALIZED {{log_events}},
stages AS (
    SELECT run_id, line_no, event -> 'Stage Info' AS info,
           try_cast(info ->> 'Stage ID' AS BIGINT) AS stage_id,
           try_cast(info ->> 'Submission Time' AS BIGINT) AS submitted,
           try_cast(info ->> 'Completion Time' AS BIGINT) AS completed
    FROM events WHERE kind = 'StageCompleted'
), counters AS (
    SELECT run_id, line_no, substr(counter ->> 'Name', 18) AS name,
           try_cast(regexp_extract(counter ->> 'Value', '^' || {{decimal_pattern}} || '$')
                    AS DOUBLE) AS value
    FROM (SELECT *, unnest(json_extract(info, '$.Accumulables[*]')) AS counter FROM stages)
    WHERE starts_with(counter ->> 'Name', 'internal.metrics.')
), metrics AS (
    SELECT run_id, line_no,
           sum(value) FILTER (name = 'input.bytesRead') AS input_bytes,
           sum(value) FILTER (name = 'input.recordsRead') AS input_records,
           sum(value) FILTER (name = 'output.bytesWritten') AS output_bytes,
           sum(value) FILTER (name = 'shuffle.write.bytesWritten') AS shuffle_write_bytes,
           sum(value) FILTER (name = 'shuffle.write.recordsWritten') AS shuffle_write_records,
           sum(value) FILTER (name IN ('shuffle.read.localBytesRead',
                                       'shuffle.read.remoteBytesRead')) AS shuffle_read_bytes,
           sum(value) FILTER (name = 'executorRunTime') AS executor_run_ms,
           sum(value) FILTER (name = 'jvmGCTime') AS gc_ms
    FROM counters
    GROUP BY ALL
), owners AS (
    SELECT run_id, try_cast(listed AS BIGINT) AS stage_id, first(job_id ORDER BY line_no) AS job_id
    FROM (SELECT *, unnest(json_extract_string(event, '$."Stage IDs"[*]')) AS listed
          FROM events WHERE kind = 'JobStart')
    GROUP BY ALL
), starts AS (
    SELECT run_id, last(stamp ORDER BY line_no) AS started
    FROM events WHERE kind = 'ApplicationStart'
    GROUP BY run_id
), timed AS (
    SELECT *, coalesce(started, min(submitted) OVER (PARTITION BY run_id), 0) AS zero
    FROM stages LEFT JOIN starts USING (run_id)
)
SELECT run_id, line_no, stage_id, job_id, coalesce(info ->> 'Stage Name', '') AS name,
       coalesce(try_cast(info ->> 'Number of Tasks' AS BIGINT), 0) AS tasks,
       coalesce((submitted - zero) / 1000, 0) AS start_s,
       coalesce((completed - zero) / 1000, start_s) AS end_s,
       end_s - start_s AS duration_s,
       coalesce(COLUMNS(metrics.* EXCLUDE (run_id, line_no)), 0)
FROM timed LEFT JOIN owners USING (run_id, stage_id) LEFT JOIN metrics USING (run_id, line_no)
