WITH flights AS (SELECT '' AS dataset, * FROM flights_clean)
SELECT origin, month, cause_rank, cause, frequency FROM {{ranked_causes}} WHERE cause_rank <= 3
