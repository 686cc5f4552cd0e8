-- The lines of stored outputs that are neither empty nor a header, with their fields.
SELECT *, string_split(line, ',') AS f
FROM report_lines
WHERE line <> ''
QUALIFY row_number() OVER (PARTITION BY batch_id, job, dataset, tool ORDER BY line_no) > 1
     OR regexp_full_match(split_part(line, ',', 3), {{decimal_pattern}})
