SELECT month, CASE WHEN month <= 6 THEN 1 ELSE 2 END AS attempt, count(*) AS flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       coalesce(sum(dep_delay), 0) AS dep_delay_sum
FROM {{prepare_flights}}
GROUP BY month
