WITH good AS {{successful_runs}}
SELECT count(*) + (SELECT count(*) FROM imported_timings) AS runs,
       count(*) AS recorded_runs,
       count(*) FILTER (status <> 'ok') AS failed_runs,
       avg((status = 'ok')::INT) AS success_rate,
       max(started_at) AS latest_start,
       (SELECT coalesce(sum(wall_seconds), 0) / 60 FROM good) AS wall_minutes,
       (SELECT coalesce(sum(input_bytes), 0)::BIGINT FROM good) AS input_bytes,
       (SELECT count(DISTINCT (env, tool, job, dataset)) FROM good) AS configurations
FROM run_records
