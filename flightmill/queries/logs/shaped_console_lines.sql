-- Console lines with the parts of each stage line shape, and the first shape that fits.
WITH matched AS (
    SELECT *,
           regexp_extract(line, 'Hadoop job information for (Stage-\d+): '
                                || 'number of mappers: (\d+); number of reducers: (\d+)',
                          ['stage', 'mappers', 'reducers']) AS launch,
           regexp_extract(line, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d\d\d) (Stage-\d+) '
                                || 'map = \d+%,\s+reduce = \d+%', ['stamp', 'stage']) AS progress,
           try_strptime(progress['stamp'], '%Y-%m-%d %H:%M:%S,%g') AS moment,
           regexp_extract(line, '^Stage-(Stage-\d+):.*?HDFS Read: (\d+) HDFS Write: (\d+)'
                                || '.*?(SUCCESS|FAIL)',
                          ['stage', 'bytes_in', 'bytes_out', 'status']) AS totals
    FROM run_log_lines
)
SELECT *,
       CASE
           WHEN launch.stage <> '' THEN 1
           WHEN moment IS NOT NULL THEN 2
           WHEN totals.stage <> '' THEN 3
       END AS shape,
       [launch.stage, progress.stage, totals.stage][shape] AS stage_id
FROM matched
