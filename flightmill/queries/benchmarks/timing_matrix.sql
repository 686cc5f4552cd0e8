WITH times AS (
    SELECT DISTINCT ON (env, tool, job, dataset) env, job, tool, dataset, wall_seconds
    FROM {{benchmark_results}}
    ORDER BY imported
)
SELECT * FROM times
PIVOT (max(wall_seconds) FOR dataset IN ('flights_1', 'flights_20', 'flights_50', 'flights_70',
                                         'flights_cleaned', 'flights_x2', 'flights_x5'))
