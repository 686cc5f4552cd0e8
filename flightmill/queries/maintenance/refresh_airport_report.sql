WITH flights AS (
    SELECT 'before' AS dataset, * FROM {{prepare_flights}}
    UNION ALL BY NAME
    SELECT 'after' AS dataset, * FROM {{merge_flight_updates}}
), reports AS {{airport_report_by_dataset}},
earlier AS (SELECT * EXCLUDE (dataset) FROM reports WHERE dataset = 'before'),
later AS (SELECT * EXCLUDE (dataset) FROM reports WHERE dataset = 'after')
SELECT *, true AS changed FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, false FROM (FROM later INTERSECT FROM earlier)
