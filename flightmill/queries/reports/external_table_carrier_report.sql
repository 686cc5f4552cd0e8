WITH split AS (
    SELECT dataset, string_split(line, ',') AS f, ends_with(dataset, '-8c')::INT AS shift
    FROM dataset_lines
), texts AS (
    SELECT dataset, f[1] AS month, nullif(f[2], '') AS carrier, nullif(f[3], '') AS origin,
           f[5 - shift] AS dep_delay, f[6 - shift] AS arr_delay, f[7 - shift] AS cancelled
    FROM split
)
SELECT dataset, carrier, origin, unnest({{carrier_measures}})
FROM {{typed_flights}}
WHERE month IS NOT NULL
GROUP BY dataset, carrier, origin
