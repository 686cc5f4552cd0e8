SELECT carrier,
       row_number() OVER (ORDER BY sum(r.flights) DESC, carrier NULLS FIRST)::INT AS position,
       sum(r.flights)::BIGINT AS flights,
       count(*) AS airports,
       sum(coalesce(r.avg_arr_delay, 0) * r.flights) / sum(r.flights) AS avg_arr_delay,
       sum(r.cancellation_rate * r.flights) / sum(r.flights) AS cancellation_rate
FROM {{carrier_airport_report}} r
GROUP BY carrier
