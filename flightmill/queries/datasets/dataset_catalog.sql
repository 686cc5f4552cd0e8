SELECT dataset, count(DISTINCT file_name) AS files, count(*) - files AS row_count,
       sum(strlen(line) + 1)::BIGINT AS size_bytes,
       floor(size_bytes * 10 / 1048576 + 0.5) / 10 AS size_mib,
       {{dataset_percent}} AS "percent",
       CASE
           WHEN "percent" IS NULL THEN NULL
           WHEN starts_with(dataset, 'flights_cleaned') THEN 'full'
           WHEN starts_with(dataset, 'flights_x') THEN 'replica'
           ELSE 'sample'
       END AS kind
FROM dataset_lines
GROUP BY dataset
