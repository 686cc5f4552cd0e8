SELECT * FROM {{carrier_airport_report}}
