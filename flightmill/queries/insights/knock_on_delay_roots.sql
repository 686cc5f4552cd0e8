WITH RECURSIVE legs AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY fl_date, op_unique_carrier, op_carrier_fl_num,
                                          crs_dep_time, origin, dest) AS leg,
           coalesce(late_aircraft_delay > 0 AND lag(dest) OVER aircraft = origin
                    AND lag(cancelled) OVER aircraft = 0
                    AND lag(arr_delay) OVER aircraft > 0, false) AS inherited
    FROM {{kept_flights}}
    WHERE fl_date IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND crs_dep_time IS NOT NULL
    WINDOW aircraft AS (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num
                        ORDER BY crs_dep_time, origin, dest)
), chains AS (
    SELECT leg, leg AS root, 0 AS depth FROM legs WHERE NOT inherited
    UNION ALL
    SELECT l.leg, c.root, c.depth + 1 FROM chains c JOIN legs l ON l.leg = c.leg + 1 AND l.inherited
)
SELECT l.fl_date, l.op_unique_carrier, l.op_carrier_fl_num, l.origin, l.dest, l.crs_dep_time,
       l.late_aircraft_delay, depth, r.origin AS root_origin, r.crs_dep_time AS root_crs_dep_time,
       r.delay_code AS root_cause
FROM chains c JOIN legs l ON l.leg = c.leg JOIN legs r ON r.leg = c.root
WHERE depth > 0
