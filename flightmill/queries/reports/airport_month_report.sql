WITH flights AS (SELECT '' AS dataset, * FROM flights_clean)
SELECT * EXCLUDE (dataset) FROM {{airport_report_by_dataset}}
