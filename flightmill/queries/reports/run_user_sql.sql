SELECT op_unique_carrier AS carrier, month, count(*) AS arrivals,
       count(*) FILTER (arr_delay >= 15) AS late_arrivals,
       avg((arr_delay >= 15)::INT) AS late_share,
       (SELECT avg((o.arr_delay >= 15)::INT) FROM flights_clean o WHERE o.month = f.month)
           AS month_late_share
FROM flights_clean f
WHERE arr_delay IS NOT NULL
GROUP BY op_unique_carrier, month
