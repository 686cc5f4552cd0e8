-- The scale that the name in the column "dataset" stands for.
CASE
    WHEN dataset IN ('flights_cleaned', 'flights_cleaned-8c') THEN 100
    ELSE coalesce(
        100 * try_cast(regexp_extract(dataset, '^flights_x([0-9]+)(-8c)?$', 1) AS INT),
        try_cast(regexp_extract(dataset, '^flights_([0-9]+)(-8c)?$', 1) AS INT))
END
