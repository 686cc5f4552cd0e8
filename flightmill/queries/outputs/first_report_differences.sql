SELECT batch_id, job, dataset, candidate,
       row_number() OVER (PARTITION BY batch_id, job, dataset, candidate
                          ORDER BY only_in NULLS LAST, key_1, key_2, field_no)::INT AS position,
       key_1, key_2, only_in, field_no, baseline_value, candidate_value
FROM ({{report_key_differences}} UNION ALL BY NAME {{report_cell_differences}})
QUALIFY position <= 5
