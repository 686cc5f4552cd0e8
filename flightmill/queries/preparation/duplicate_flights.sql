SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time,
       count(*) AS copies,
       count(DISTINCT (month, dep_delay, arr_delay, cancelled, cancellation_code, carrier_delay,
                       weather_delay, nas_delay, security_delay, late_aircraft_delay)) AS variants
FROM {{judged_flights}}
WHERE reject_reason IS NULL
GROUP BY ALL
HAVING count(*) > 1
