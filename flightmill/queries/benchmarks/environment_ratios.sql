SELECT job, tool,
       max(flights_cleaned) FILTER (env = 'local') AS local_seconds,
       max(flights_cleaned) FILTER (env = 'yarn') AS yarn_seconds,
       max(flights_cleaned) FILTER (env = 'aws') AS aws_seconds,
       nullif(yarn_seconds, 0) / nullif(local_seconds, 0) AS yarn_ratio,
       nullif(aws_seconds, 0) / nullif(local_seconds, 0) AS aws_ratio
FROM {{timing_matrix}}
SEMI JOIN (FROM {{benchmark_results}} WHERE dataset = 'flights_cleaned') USING (job, tool)
GROUP BY job, tool
