-- The first rule that a normalised flight breaks.
CASE
    WHEN diverted = 1 THEN 'diverted'
    WHEN op_unique_carrier IS NULL OR origin IS NULL OR dest IS NULL
         OR month IS NULL OR cancelled IS NULL THEN 'missing_key'
    WHEN month NOT BETWEEN 1 AND 12 THEN 'invalid_month'
    WHEN NOT regexp_full_match(origin, '[A-Z]{3}')
         OR NOT regexp_full_match(dest, '[A-Z]{3}') THEN 'invalid_airport'
    WHEN NOT (cancelled = 1 AND cancellation_code IS NOT NULL
              OR cancelled = 0 AND cancellation_code IS NULL) THEN 'inconsistent_cancellation'
    WHEN cancelled = 0 AND (dep_delay IS NULL OR arr_delay IS NULL) THEN 'missing_delay'
    WHEN cause_total > 0 AND abs(cause_total - arr_delay) > 1 THEN 'inconsistent_causes'
END
