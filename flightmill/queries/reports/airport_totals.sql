SELECT origin,
       row_number() OVER (ORDER BY count(dep_delay) DESC, origin)::INT AS position,
       count(dep_delay) AS flights
FROM flights_clean
GROUP BY origin
