WITH events AS MATERIALIZED {{log_events}},
lives AS (
    SELECT run_id, last(stamp ORDER BY line_no) FILTER (kind = 'ApplicationStart') AS started,
           last(stamp ORDER BY line_no) FILTER (kind = 'ApplicationEnd') AS ended
    FROM events
    GROUP BY run_id
), timed AS (
    SELECT run_id, line_no,
           try_cast(event -> 'Stage Info' ->> 'Submission Time' AS BIGINT) AS submitted,
           try_cast(event -> 'Stage Info' ->> 'Completion Time' AS BIGINT) AS completed,
           greatest(submitted, started) AS opens, least(completed, ended) AS closes
    FROM events JOIN lives USING (run_id)
    WHERE kind = 'StageCompleted'
), stages AS MATERIALIZED (
    SELECT *, max(closes) OVER (PARTITION BY run_id ORDER BY opens, line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM timed
    WHERE submitted < completed AND opens < closes
), swept AS (
    SELECT run_id, min(opens) AS first_opens, max(closes) AS last_closes,
           sum(greatest(closes - greatest(opens, covered), 0)) AS busy,
           sum(greatest(opens - covered, 0)) AS idle,
           max((SELECT count(*) FROM stages o
                WHERE o.run_id = s.run_id AND o.opens <= s.opens AND s.opens < o.closes)) AS peak
    FROM stages s
    GROUP BY run_id
)
SELECT run_id, (ended - started) / 1000 AS engine_seconds,
       coalesce(coalesce(first_opens, ended) - started, 0) / 1000 AS startup_s,
       coalesce(busy, 0) / 1000 AS busy_s, coalesce(idle, 0) / 1000 AS idle_s,
       coalesce(ended - last_closes, 0) / 1000 AS shutdown_s, coalesce(peak, 0) AS peak_stages
FROM lives LEFT JOIN swept USING (run_id)
