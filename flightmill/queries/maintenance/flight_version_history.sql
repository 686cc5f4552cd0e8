WITH statements AS (
    SELECT struct_pack(fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, crs_dep_time)
               AS flight,
           sent_at, update_id,
           CASE WHEN reject_reason IS NULL THEN struct_pack(
               month := month,
               dep_delay := CASE WHEN cancelled = 0 THEN dep_delay END,
               arr_delay := CASE WHEN cancelled = 0 THEN arr_delay END,
               cancelled := cancelled,
               cancellation_code := cancellation_label,
               delay_code := delay_code)
           END AS state
    FROM (SELECT * FROM {{kept_flights}}
          UNION ALL
          SELECT * FROM {{judged_reports}} WHERE update_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY flight, sent_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM statements
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY flight ORDER BY sent_at NULLS FIRST)
), periods AS (
    SELECT *, lead(sent_at) OVER in_time AS valid_to, (count(state) OVER in_time)::INT AS version
    FROM changes
    WINDOW in_time AS (PARTITION BY flight ORDER BY sent_at NULLS FIRST)
)
SELECT unnest(flight), version, sent_at AS valid_from, valid_to, update_id, unnest(state)
FROM periods
WHERE state IS NOT NULL
