-- The valid row that stands for each flight key.
SELECT * FROM {{judged_flights}}
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time
    ORDER BY month, dep_delay NULLS FIRST, arr_delay NULLS FIRST, cancelled,
             cancellation_code NULLS FIRST, carrier_delay, weather_delay, nas_delay,
             security_delay, late_aircraft_delay) = 1
