SELECT *, false AS imported FROM {{copied_records}}
UNION ALL BY NAME
SELECT *, 'aws-emr-' || tool || '-' || job || '-' || dataset AS run_id, 'aws-emr' AS batch_id,
       'ok' AS status, 1 AS repetition, input_bytes / 1048576 AS input_mib, true AS imported
FROM imported_timings
