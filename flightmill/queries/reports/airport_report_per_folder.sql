WITH flights AS (SELECT * FROM {{read_datasets_by_header}} WHERE month IS NOT NULL)
SELECT * FROM {{airport_report_by_dataset}}
