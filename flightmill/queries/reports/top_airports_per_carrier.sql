SELECT carrier,
       row_number() OVER (PARTITION BY carrier ORDER BY flights DESC, origin)::INT AS position,
       origin, flights, avg_arr_delay
FROM {{carrier_airport_report}}
QUALIFY position <= 25
