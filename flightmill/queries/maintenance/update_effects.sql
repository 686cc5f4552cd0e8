WITH earlier AS (
    SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, month,
           CASE WHEN cancelled = 0 THEN dep_delay END AS dep_delay,
           CASE WHEN cancelled = 0 THEN arr_delay END AS arr_delay,
           cancelled, cancellation_label AS cancellation_code, delay_code
    FROM {{kept_flights}}
), pairs AS (
    SELECT a.month IS NULL AS added, b.month IS NULL AS removed,
           [a.month <> b.month, a.dep_delay IS DISTINCT FROM b.dep_delay,
            a.arr_delay IS DISTINCT FROM b.arr_delay, a.cancelled <> b.cancelled,
            a.cancellation_code IS DISTINCT FROM b.cancellation_code,
            a.delay_code IS DISTINCT FROM b.delay_code] AS changes
    FROM earlier a FULL JOIN {{merge_flight_updates}} b
        ON a.op_unique_carrier = b.op_unique_carrier AND a.origin = b.origin AND a.dest = b.dest
        AND a.fl_date IS NOT DISTINCT FROM b.fl_date
        AND a.op_carrier_fl_num IS NOT DISTINCT FROM b.op_carrier_fl_num
        AND a.crs_dep_time IS NOT DISTINCT FROM b.crs_dep_time
), effects(effect, column_name, happened) AS (
    SELECT 'changed', unnest(['month', 'dep_delay', 'arr_delay', 'cancelled', 'cancellation_code',
                              'delay_code']), unnest(changes)
    FROM pairs WHERE NOT (added OR removed)
    UNION ALL SELECT 'added', NULL, added FROM pairs
    UNION ALL SELECT 'removed', NULL, removed FROM pairs
)
SELECT effect, column_name, count(*) AS flights FROM effects WHERE happened GROUP BY ALL
