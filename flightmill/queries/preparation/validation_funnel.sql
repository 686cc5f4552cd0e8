WITH judged AS {{judged_flights}},
steps(step_no, step) AS (
    VALUES (0, 'input'), (1, 'diverted'), (2, 'missing_key'), (3, 'invalid_month'),
           (4, 'invalid_airport'), (5, 'inconsistent_cancellation'), (6, 'missing_delay'),
           (7, 'inconsistent_causes'), (8, 'duplicate')
), removals AS (
    SELECT reject_reason AS step, count(*) AS removed FROM judged GROUP BY reject_reason
    UNION ALL
    SELECT 'duplicate', count(*) - (SELECT count(*) FROM {{kept_flights}})
    FROM judged WHERE reject_reason IS NULL
)
SELECT step_no, step, coalesce(r.removed, 0) AS removed,
       ((SELECT count(*) FROM judged) - sum(coalesce(r.removed, 0)) OVER (ORDER BY step_no))::BIGINT
           AS remaining
FROM steps LEFT JOIN removals r USING (step)
