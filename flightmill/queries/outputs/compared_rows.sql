-- The baseline's and each candidate's last line for every key that either has.
WITH keyed AS (
    SELECT batch_id, job, dataset, tool, f[1] AS key_1, coalesce(f[2], '') AS key_2,
           arg_max(line, line_no) AS line
    FROM {{output_data_lines}}
    GROUP BY ALL
), baseline AS (
    SELECT * EXCLUDE (tool, line), unnest(['spark-sql', 'hive']) AS candidate, line AS baseline_line
    FROM keyed WHERE tool = 'spark-core'
), candidates AS (
    SELECT * EXCLUDE (tool, line), tool AS candidate, line AS candidate_line
    FROM keyed WHERE tool IN ('spark-sql', 'hive')
)
SELECT * FROM baseline FULL JOIN candidates USING (batch_id, job, dataset, candidate, key_1, key_2)
