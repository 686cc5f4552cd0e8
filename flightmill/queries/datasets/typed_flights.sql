-- The relation "texts" with its numeric flight columns read from text.
WITH numbers AS (
    SELECT * EXCLUDE (month, dep_delay, arr_delay, cancelled),
           try_cast(regexp_extract(COLUMNS(['month', 'dep_delay', 'arr_delay', 'cancelled']),
                                   '^' || {{decimal_pattern}} || '$') AS DOUBLE)
    FROM texts
)
SELECT * REPLACE (
    CASE WHEN month = trunc(month) THEN try_cast(month AS INT) END AS month,
    CASE WHEN cancelled = trunc(cancelled) THEN try_cast(cancelled AS INT) END AS cancelled)
FROM numbers
