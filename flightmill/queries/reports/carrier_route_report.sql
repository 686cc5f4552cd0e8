SELECT op_unique_carrier AS carrier, origin, dest, unnest({{carrier_measures}})
FROM flights_clean
GROUP BY op_unique_carrier, origin, dest
