SELECT origin, count(DISTINCT op_unique_carrier) AS carriers, count(*) AS flights,
       max(arr_delay) AS max_arr_delay, count(DISTINCT month) AS months,
       count(*) FILTER (dep_delay < 15) AS low_flights,
       count(*) FILTER (dep_delay BETWEEN 15 AND 60) AS medium_flights,
       count(*) FILTER (dep_delay > 60) AS high_flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights
FROM {{prepare_flights}}
GROUP BY origin
