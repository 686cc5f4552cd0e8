SELECT * FROM {{airport_month_report}}
