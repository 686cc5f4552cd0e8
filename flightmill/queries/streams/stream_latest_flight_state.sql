SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time,
       update_id, sent_at, dep_delay, arr_delay, cancelled, diverted,
       original.cancellation_code AS cancellation_code,
       count(DISTINCT update_id) OVER flight AS versions
FROM {{judged_reports}}
WHERE update_id IS NOT NULL
WINDOW flight AS (
    PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time)
QUALIFY row_number() OVER (flight ORDER BY sent_at DESC, update_id DESC) = 1
