SELECT * FROM run_records WHERE status = 'ok' UNION ALL BY NAME SELECT * FROM imported_timings
