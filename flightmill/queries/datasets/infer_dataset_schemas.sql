WITH cells AS (
    SELECT dataset, unnest(string_split(header, ',')) AS column_name,
           nullif(unnest(CASE WHEN line <> header THEN string_split(line, ',') END), '') AS value
    FROM {{headed_lines}}
), tested AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS is_integer FROM cells
)
SELECT dataset, column_name,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(value AS INT)) FILTER (is_integer) THEN 'int'
           WHEN count(try_cast(value AS BIGINT)) FILTER (is_integer) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(value, {{decimal_pattern}})) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(value) AS value_count
FROM tested
WHERE column_name IS NOT NULL
GROUP BY dataset, column_name
