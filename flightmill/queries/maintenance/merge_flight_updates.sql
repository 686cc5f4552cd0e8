WITH contenders AS (
    SELECT * FROM {{kept_flights}}
    UNION ALL
    SELECT * FROM {{judged_reports}} WHERE update_id IS NOT NULL
)
SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, month,
       CASE WHEN cancelled = 0 THEN dep_delay END AS dep_delay,
       CASE WHEN cancelled = 0 THEN arr_delay END AS arr_delay,
       cancelled, cancellation_label AS cancellation_code, delay_code, update_id
FROM contenders
QUALIFY reject_reason IS NULL AND row_number() OVER (
    PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time
    ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1
