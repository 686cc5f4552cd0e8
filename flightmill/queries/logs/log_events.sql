-- Event log lines with their JSON object, which is null for a broken line, and its kind.
SELECT *, substr(regexp_extract(event ->> 'Event', '^SparkListener.*'), 14) AS kind,
       try_cast(event ->> 'Job ID' AS BIGINT) AS job_id,
       try_cast(event ->> 'Timestamp' AS BIGINT) AS stamp
FROM (SELECT *, CASE WHEN json_valid(line) AND starts_with(ltrim(line), '{') THEN line END AS event
      FROM event_log_lines)
