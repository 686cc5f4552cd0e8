-- The causes of the relation "flights", ranked per data set, airport and month.
SELECT dataset, origin, month, cause, count(*) AS frequency,
       row_number() OVER (PARTITION BY dataset, origin, month ORDER BY count(*) DESC, cause)::INT
           AS cause_rank
FROM (SELECT *, trim(unnest([cancellation_code, delay_code]), ' ') AS cause FROM flights)
WHERE cause NOT IN ('', 'None')
GROUP BY dataset, origin, month, cause
