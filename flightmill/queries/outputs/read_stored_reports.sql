WITH split AS (
    SELECT batch_id, job, dataset, tool,
           [nullif(x, '') FOR x IN string_split(line, ',')] AS t,
           [try_cast(regexp_extract(x, '^[+-]?[0-9]+$') AS BIGINT) FOR x IN t] AS i,
           [try_cast(regexp_extract(x, '^' || {{decimal_pattern}} || '$') AS DOUBLE)
            FOR x IN t] AS d
    FROM report_lines
    WHERE regexp_full_match(split_part(line, ',', 3), '[0-9]+')
)
SELECT batch_id, job, dataset, tool, t[1] AS carrier, t[2] AS origin, i[3] AS flights,
       d[4] AS min_arr_delay, d[5] AS max_arr_delay, d[6] AS avg_arr_delay,
       d[7] AS cancellation_rate, t[8] AS active_months
FROM split WHERE job = 'job_1' AND len(t) = 8
UNION ALL BY NAME
SELECT batch_id, job, dataset, tool, t[1] AS origin, try_cast(i[2] AS INT) AS month,
       i[3] AS low_flights, d[4] AS low_avg_dep_delay, d[5] AS low_avg_arr_delay,
       i[6] AS medium_flights, d[7] AS medium_avg_dep_delay, d[8] AS medium_avg_arr_delay,
       i[9] AS high_flights, d[10] AS high_avg_dep_delay, d[11] AS high_avg_arr_delay,
       t[12] AS top_causes
FROM split WHERE job = 'job_2' AND len(t) = 12
