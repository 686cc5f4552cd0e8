SELECT op_unique_carrier AS carrier, origin, unnest({{carrier_measures}})
FROM flights_clean
GROUP BY op_unique_carrier, origin
