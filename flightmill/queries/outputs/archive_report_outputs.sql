SELECT batch_id, job, dataset, tool,
       row_number() OVER (output ORDER BY line_no)::INT AS position,
       line, count(*) OVER output AS output_rows
FROM {{output_data_lines}}
WINDOW output AS (PARTITION BY batch_id, job, dataset, tool)
QUALIFY position <= 10
