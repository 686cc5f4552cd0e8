WITH offered AS (
    SELECT *, unnest(['low', 'medium', 'high']) AS band,
           unnest([dep_delay < 15, dep_delay BETWEEN 15 AND 60, dep_delay > 60]) AS belongs
    FROM flights_clean
)
SELECT origin, month, band, count(*) FILTER (belongs) AS flights,
       round((avg(dep_delay) FILTER (belongs))::DECIMAL(38, 11), 2)::DOUBLE AS avg_dep_delay,
       round((avg(arr_delay) FILTER (belongs))::DECIMAL(38, 11), 2)::DOUBLE AS avg_arr_delay
FROM offered
GROUP BY origin, month, band
