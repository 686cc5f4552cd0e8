SELECT 'flights_x2' AS dataset, unnest([1, 2]) AS copy_no, * FROM flights_clean
UNION ALL
SELECT 'flights_x5', unnest([1, 2, 3, 4, 5]), * FROM flights_clean
