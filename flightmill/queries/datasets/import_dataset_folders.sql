WITH split AS (
    SELECT *, string_split(line, ',') AS f, string_split(header, ',') AS h FROM {{headed_lines}}
), texts AS (
    SELECT *, nullif(f[list_position(h, 'month')], '') AS month,
           nullif(f[list_position(h, 'origin')], '') AS origin,
           nullif(f[list_position(h, 'dep_delay')], '') AS dep_delay,
           nullif(f[list_position(h, 'arr_delay')], '') AS arr_delay,
           nullif(f[list_position(h, 'cancelled')], '') AS cancelled,
           list_count([month, dep_delay, arr_delay, cancelled]) AS numbers_written
    FROM split
)
SELECT dataset, file_name,
       CASE
           WHEN line = '' THEN 'empty'
           WHEN line = header THEN 'header'
           WHEN len(f) <> len(h) THEN 'field_count'
           WHEN list_count([month, dep_delay, arr_delay, cancelled]) < numbers_written
               THEN 'unreadable_number'
           WHEN month IS NULL OR origin IS NULL OR cancelled IS NULL THEN 'missing_key'
           ELSE 'loaded'
       END AS outcome,
       count(*) AS lines, min(line_no) AS first_line_no,
       CASE WHEN outcome = 'loaded' THEN coalesce(sum(dep_delay), 0) END AS dep_delay_sum,
       CASE WHEN outcome = 'loaded' THEN coalesce(sum(arr_delay), 0) END AS arr_delay_sum
FROM {{typed_flights}}
GROUP BY dataset, file_name, outcome
