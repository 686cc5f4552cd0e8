SELECT run_id, {{dataset_percent}} AS dataset_percent,
       CASE
           WHEN dataset_percent IS NULL THEN dataset
           ELSE if(dataset_percent > 100, (dataset_percent // 100) || '×', dataset_percent || '%')
                || if(ends_with(dataset, '-8c'), ' senza dest', '')
       END AS dataset_label,
       CASE tool
           WHEN 'spark-core' THEN 'Spark Core'
           WHEN 'spark-sql' THEN 'Spark SQL'
           WHEN 'hive' THEN 'Hive'
       END AS tool_label,
       input_bytes / 1048576 AS input_mib,
       round(wall_seconds::DECIMAL(30, 9) - engine_seconds::DECIMAL(30, 9), 3)::DOUBLE
           AS overhead_seconds
FROM run_records
