WITH reports AS MATERIALIZED (
    SELECT dataset, op_unique_carrier AS carrier, origin, unnest({{carrier_measures}}),
           try_cast(regexp_extract(dataset, '^flights_x([0-9]+)$', 1) AS BIGINT) AS factor
    FROM {{read_datasets_by_header}}
    WHERE month IS NOT NULL
    GROUP BY dataset, op_unique_carrier, origin
), actual AS (
    SELECT * FROM reports WHERE factor IS NOT NULL
), replicas AS (
    SELECT DISTINCT dataset, substr(dataset, 10)::BIGINT AS factor, 'flights_cleaned' AS source
    FROM dataset_lines WHERE regexp_full_match(dataset, 'flights_x[0-9]+')
), expected AS (
    SELECT s.* REPLACE (r.dataset AS dataset, s.flights * r.factor AS flights)
    FROM replicas r
    JOIN reports s ON s.dataset = r.source
), cells AS (
    SELECT coalesce(e.dataset, a.dataset) AS dataset, coalesce(e.carrier, a.carrier) AS carrier,
           coalesce(e.origin, a.origin) AS origin,
           CASE
               WHEN a.flights IS NULL THEN 'only_in_baseline'
               WHEN e.flights IS NULL THEN 'only_in_candidate'
               ELSE 'cell'
           END AS difference,
           unnest(['flights', 'min_arr_delay', 'max_arr_delay', 'avg_arr_delay',
                   'cancellation_rate', 'active_months']) AS column_name,
           unnest([e.flights::TEXT, e.min_arr_delay::TEXT, e.max_arr_delay::TEXT,
                   e.avg_arr_delay::TEXT, e.cancellation_rate::TEXT, e.active_months])
               AS baseline_value,
           unnest([a.flights::TEXT, a.min_arr_delay::TEXT, a.max_arr_delay::TEXT,
                   a.avg_arr_delay::TEXT, a.cancellation_rate::TEXT, a.active_months])
               AS candidate_value
    FROM expected e FULL JOIN actual a
        ON e.dataset = a.dataset AND e.carrier IS NOT DISTINCT FROM a.carrier
        AND e.origin IS NOT DISTINCT FROM a.origin
)
SELECT * FROM cells WHERE difference = 'cell' AND baseline_value IS DISTINCT FROM candidate_value
UNION ALL BY NAME
SELECT DISTINCT dataset, carrier, origin, difference FROM cells WHERE difference <> 'cell'
