SELECT sent_at::DATE AS sent_day, coalesce(reject_reason, 'valid') AS outcome,
       count(DISTINCT update_id) AS updates, max(sent_at) AS last_sent_at
FROM {{judged_reports}}
WHERE update_id IS NOT NULL
GROUP BY ALL
