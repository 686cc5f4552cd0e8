WITH data AS {{output_data_lines}},
well_formed AS (
    SELECT *, -try_cast(f[3] AS HUGEINT) AS number FROM data
    WHERE job = 'job_1' AND len(f) = 8 AND regexp_full_match(f[3], '[0-9]+')
    UNION ALL
    SELECT *, try_cast(f[2] AS HUGEINT) FROM data
    WHERE job = 'job_2' AND len(f) = 12 AND regexp_full_match(f[2], '[0-9]+')
), ordered AS (
    SELECT *, f[1] < lag(f[1]) OVER output
              OR f[1] = lag(f[1]) OVER output AND number < lag(number) OVER output AS is_break
    FROM well_formed
    WINDOW output AS (PARTITION BY batch_id, job, dataset, tool ORDER BY line_no)
), findings AS (
    SELECT batch_id, job, dataset, tool, count(*) AS good,
           count(DISTINCT (f[1], f[2])) AS distinct_keys, count(*) FILTER (is_break) AS breaks
    FROM ordered
    GROUP BY ALL
), sizes AS (
    SELECT batch_id, job, dataset, tool, count(*) AS n FROM data GROUP BY ALL
)
SELECT batch_id, job, dataset, tool, coalesce(n, 0) AS data_rows,
       data_rows - coalesce(good, 0) AS malformed_rows,
       coalesce(good - distinct_keys, 0) AS repeated_keys, coalesce(breaks, 0) AS order_breaks
FROM (SELECT DISTINCT batch_id, job, dataset, tool FROM report_lines)
LEFT JOIN sizes USING (batch_id, job, dataset, tool)
LEFT JOIN findings USING (batch_id, job, dataset, tool)
WHERE job IN ('job_1', 'job_2')
