SELECT origin, dest, count(*) AS flights, (sum(count(*)) OVER ())::BIGINT AS total_flights
FROM flights_clean
GROUP BY origin, dest
QUALIFY flights >= 0.002 * total_flights
