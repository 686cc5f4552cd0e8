WITH shared AS (
    SELECT *, string_split(baseline_line, ',') AS b, string_split(candidate_line, ',') AS c
    FROM {{compared_rows}}
), cells AS (
    SELECT batch_id, job, dataset, candidate, key_1, key_2,
           generate_subscripts(b, 1)::INT AS field_no,
           unnest(b) AS baseline_value, unnest(c) AS candidate_value
    FROM shared WHERE len(b) = len(c)
)
SELECT * FROM cells
WHERE CASE
    WHEN regexp_full_match(baseline_value, {{decimal_pattern}})
         AND regexp_full_match(candidate_value, {{decimal_pattern}})
    THEN abs(try_cast(baseline_value AS DECIMAL(37, 12))
             - try_cast(candidate_value AS DECIMAL(37, 12))) > 0.011
    ELSE baseline_value <> candidate_value
END
UNION ALL
SELECT batch_id, job, dataset, candidate, key_1, key_2, 0, baseline_line, candidate_line
FROM shared WHERE len(b) <> len(c)
