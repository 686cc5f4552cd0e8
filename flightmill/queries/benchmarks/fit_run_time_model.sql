WITH taken AS (
    SELECT env, tool, job, wall_seconds AS y, input_bytes / 1048576 AS x
    FROM run_records
    WHERE status = 'ok' AND input_bytes IS NOT NULL
), lines AS (
    SELECT env, tool, job, avg(y) AS mean, covar_pop(x, y) / var_pop(x) AS slope,
           mean - slope * avg(x) AS intercept
    FROM taken
    GROUP BY env, tool, job
    HAVING count(DISTINCT x) > 1
)
SELECT env, tool, job, count(*) AS runs, intercept AS fixed_seconds, slope AS seconds_per_mib,
       CASE WHEN count(DISTINCT y) > 1
            THEN 1 - sum((y - intercept - slope * x) ** 2) / sum((y - mean) ** 2)
       END AS r_squared,
       intercept + 10240 * slope AS forecast_seconds
FROM taken JOIN lines USING (env, tool, job)
GROUP BY env, tool, job, intercept, slope
