SELECT reject_reason, fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time,
       month, dep_delay, arr_delay, cancelled, diverted, cancellation_code,
       carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
FROM (SELECT reject_reason, original.* FROM {{judged_flights}})
WHERE reject_reason IS NOT NULL
