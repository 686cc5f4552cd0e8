WITH kept AS {{kept_flights}},
clean AS {{prepare_flights}},
small AS (SELECT count(*) AS flights FROM clean GROUP BY origin HAVING count(*) < 50),
items(section, item, value) AS (
    SELECT 'size', 'rows_before', count(*)::DOUBLE FROM flights_raw
    UNION ALL SELECT 'size', 'columns_before', count(*) FROM (DESCRIBE flights_raw)
    UNION ALL SELECT 'size', 'rows_after', count(*) FROM clean
    UNION ALL SELECT 'size', 'columns_after', 9
    UNION ALL SELECT 'excluded', step, removed FROM {{validation_funnel}} WHERE step_no > 0
    UNION ALL SELECT 'transformed', 'cancelled_with_delay', count(*) FROM kept
              WHERE cancelled = 1 AND (dep_delay IS NOT NULL OR arr_delay IS NOT NULL)
    UNION ALL SELECT 'transformed', 'with_cause', count(*) FROM kept WHERE cause_total > 0
    UNION ALL SELECT 'nulls', *
              FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean) ON COLUMNS(*))
    UNION ALL SELECT 'stats', 'cancelled', count(*) FROM clean WHERE cancelled = 1
    UNION ALL SELECT 'stats', 'dep_delay_min', min(dep_delay) FROM clean
    UNION ALL SELECT 'stats', 'dep_delay_max', max(dep_delay) FROM clean
    UNION ALL SELECT 'stats', 'arr_delay_min', min(arr_delay) FROM clean
    UNION ALL SELECT 'stats', 'arr_delay_max', max(arr_delay) FROM clean
    UNION ALL SELECT 'stats', 'dep_over_24h', count(*) FROM clean WHERE dep_delay > 1440
    UNION ALL SELECT 'stats', 'arr_over_24h', count(*) FROM clean WHERE arr_delay > 1440
    UNION ALL SELECT 'stats', 'carriers', count(DISTINCT op_unique_carrier) FROM clean
    UNION ALL SELECT 'stats', 'origins', count(DISTINCT origin) FROM clean
    UNION ALL SELECT 'stats', 'small_airports', count(*) FROM small
    UNION ALL SELECT 'stats', 'small_airport_flights', coalesce(sum(flights), 0) FROM small
)
SELECT * FROM items
