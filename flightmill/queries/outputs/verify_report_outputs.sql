WITH comparisons AS (
    SELECT batch_id, job, dataset, list(DISTINCT tool) AS tools,
           unnest(['spark-sql', 'hive']) AS candidate
    FROM report_lines
    GROUP BY batch_id, job, dataset
), sides AS (
    SELECT batch_id, job, dataset, candidate, count(baseline_line) AS b, count(candidate_line) AS c
    FROM {{compared_rows}}
    GROUP BY ALL
), found AS (
    SELECT batch_id, job, dataset, candidate, count(*) AS n
    FROM ({{report_key_differences}} UNION ALL BY NAME {{report_cell_differences}})
    GROUP BY ALL
)
SELECT batch_id, job, dataset, candidate,
       coalesce(b, 0) AS baseline_rows, coalesce(c, 0) AS candidate_rows,
       coalesce(n, 0) AS differences,
       list_has_all(tools, ['spark-core', candidate]) AND n IS NULL AS passed
FROM comparisons
LEFT JOIN sides USING (batch_id, job, dataset, candidate)
LEFT JOIN found USING (batch_id, job, dataset, candidate)
