SELECT * FROM {{judged_reports}} WHERE update_id IS NULL
