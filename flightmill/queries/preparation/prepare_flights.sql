SELECT month, op_unique_carrier, origin, dest,
       CASE WHEN cancelled = 0 THEN dep_delay END AS dep_delay,
       CASE WHEN cancelled = 0 THEN arr_delay END AS arr_delay,
       cancelled, cancellation_label AS cancellation_code, delay_code
FROM {{kept_flights}}
