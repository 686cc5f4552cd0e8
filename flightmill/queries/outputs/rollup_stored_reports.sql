WITH stored AS MATERIALIZED {{read_stored_reports}},
items AS (
    SELECT batch_id, job, dataset, tool, 'carrier' AS section, carrier AS item,
           count(*) AS report_rows, coalesce(sum(flights), 0)::BIGINT AS flights,
           coalesce(sum(avg_arr_delay * flights), 0) / nullif(sum(flights), 0) AS avg_arr_delay,
           coalesce(sum(cancellation_rate * flights), 0) / nullif(sum(flights), 0)
               AS cancellation_rate
    FROM stored WHERE job = 'job_1'
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT batch_id, job, dataset, tool, 'airport' AS section, origin AS item,
           count(*) AS report_rows,
           coalesce(sum(list_sum([low_flights, medium_flights, high_flights])), 0)::BIGINT
               AS flights
    FROM stored WHERE job = 'job_2'
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT batch_id, job, dataset, tool, 'cause' AS section, split_part(top_causes, '|', 1) AS item,
           count(*) AS report_rows
    FROM stored WHERE top_causes <> 'N/D'
    GROUP BY ALL
)
SELECT batch_id, job, dataset, tool, section, item,
       (row_number() OVER (PARTITION BY batch_id, job, dataset, tool, section
                           ORDER BY coalesce(flights, report_rows) DESC, item NULLS FIRST))::INT
           AS position,
       report_rows, flights, avg_arr_delay, cancellation_rate
FROM items
