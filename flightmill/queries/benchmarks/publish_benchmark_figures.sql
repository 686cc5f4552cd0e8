WITH wide AS (
    SELECT 'dataset_catalog' AS source, dataset AS subject, row_count, size_mib, percent
    FROM {{dataset_catalog}}
    UNION ALL BY NAME
    SELECT 'benchmark_results' AS source, concat_ws(':', env, tool, job, dataset) AS subject,
           * EXCLUDE (env, tool, job, dataset, imported)
    FROM {{benchmark_results}}
    QUALIFY row_number() OVER (PARTITION BY env, tool, job, dataset ORDER BY imported) = 1
    UNION ALL BY NAME
    SELECT 'environment_ratios' AS source, job || ':' || tool AS subject, yarn_ratio, aws_ratio
    FROM {{environment_ratios}}
    UNION ALL BY NAME
    SELECT 'scaling_ratios' AS source, concat_ws(':', env, tool, job) AS subject,
           sample_to_full, full_to_x5
    FROM {{scaling_ratios}}
    UNION ALL BY NAME
    (SELECT 'newest_run' AS source, run_id AS subject, wall_seconds, return_code
     FROM run_records ORDER BY started_at DESC, run_id DESC LIMIT 1)
)
SELECT 'quality_report' AS source, section AS subject, item AS figure, value
FROM {{quality_report}}
WHERE value IS NOT NULL
UNION ALL
SELECT * FROM (SELECT source, subject, COLUMNS(* EXCLUDE (source, subject))::DOUBLE FROM wide)
    UNPIVOT (value FOR figure IN (COLUMNS(* EXCLUDE (source, subject))))
