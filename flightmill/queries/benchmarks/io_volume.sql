SELECT env, tool, job, input_bytes, count(*) AS runs, input_bytes / 1048576 AS input_mib,
       avg(moved) / 1048576 AS moved_mib
FROM (SELECT *, if(tool = 'hive', hdfs_read_bytes, shuffle_write_bytes) AS moved FROM run_records)
WHERE status = 'ok' AND moved IS NOT NULL AND input_bytes IS NOT NULL
GROUP BY env, tool, job, input_bytes
