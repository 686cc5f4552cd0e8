-- The airport report of each data set in the relation "flights".
WITH means AS (
    SELECT dataset, origin, month,
           count(*) FILTER (dep_delay < 15) AS low_flights,
           avg(dep_delay) FILTER (dep_delay < 15) AS low_dep,
           avg(arr_delay) FILTER (dep_delay < 15) AS low_arr,
           count(*) FILTER (dep_delay BETWEEN 15 AND 60) AS medium_flights,
           avg(dep_delay) FILTER (dep_delay BETWEEN 15 AND 60) AS medium_dep,
           avg(arr_delay) FILTER (dep_delay BETWEEN 15 AND 60) AS medium_arr,
           count(*) FILTER (dep_delay > 60) AS high_flights,
           avg(dep_delay) FILTER (dep_delay > 60) AS high_dep,
           avg(arr_delay) FILTER (dep_delay > 60) AS high_arr
    FROM flights
    GROUP BY ALL
), ranked AS {{ranked_causes}}
SELECT dataset, origin, month,
       low_flights,
       round(low_dep::DECIMAL(38, 11), 2)::DOUBLE AS low_avg_dep_delay,
       round(low_arr::DECIMAL(38, 11), 2)::DOUBLE AS low_avg_arr_delay,
       medium_flights,
       round(medium_dep::DECIMAL(38, 11), 2)::DOUBLE AS medium_avg_dep_delay,
       round(medium_arr::DECIMAL(38, 11), 2)::DOUBLE AS medium_avg_arr_delay,
       high_flights,
       round(high_dep::DECIMAL(38, 11), 2)::DOUBLE AS high_avg_dep_delay,
       round(high_arr::DECIMAL(38, 11), 2)::DOUBLE AS high_avg_arr_delay,
       coalesce((SELECT string_agg(cause, '|' ORDER BY cause_rank) FROM ranked r
                 WHERE r.dataset = m.dataset AND r.origin IS NOT DISTINCT FROM m.origin
                   AND r.month = m.month AND cause_rank <= 3), 'N/D') AS top_causes
FROM means m
