WITH split AS (
    SELECT dataset, file_name, string_split(line, ',') AS f, string_split(header, ',') AS h
    FROM {{headed_lines}}
    WHERE line NOT IN ('', header)
), texts AS (
    SELECT dataset, file_name,
           nullif(f[list_position(h, 'month')], '') AS month,
           nullif(f[list_position(h, 'op_unique_carrier')], '') AS op_unique_carrier,
           nullif(f[list_position(h, 'origin')], '') AS origin,
           nullif(f[list_position(h, 'dest')], '') AS dest,
           f[list_position(h, 'dep_delay')] AS dep_delay,
           f[list_position(h, 'arr_delay')] AS arr_delay,
           f[list_position(h, 'cancelled')] AS cancelled,
           nullif(f[list_position(h, 'cancellation_code')], '') AS cancellation_code,
           nullif(f[list_position(h, 'delay_code')], '') AS delay_code
    FROM split
)
SELECT dataset, file_name, month, op_unique_carrier, origin, dest, dep_delay, arr_delay,
       cancelled, cancellation_code, delay_code
FROM {{typed_flights}}
