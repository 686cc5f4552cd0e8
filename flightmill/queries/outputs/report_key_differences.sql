SELECT batch_id, job, dataset, candidate, key_1, key_2,
       CASE WHEN baseline_line IS NULL THEN 'candidate' ELSE 'baseline' END AS only_in
FROM {{compared_rows}}
WHERE baseline_line IS NULL OR candidate_line IS NULL
