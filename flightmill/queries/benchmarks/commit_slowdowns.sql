WITH commits AS (
    SELECT env, tool, job, dataset, git_commit, count(*) AS runs, min(started_at) AS first_start,
           avg(wall_seconds) AS wall_mean
    FROM run_records
    WHERE status = 'ok' AND git_commit IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(git_commit) OVER history AS previous_commit,
       100 * (wall_mean - lag(wall_mean) OVER history) / nullif(lag(wall_mean) OVER history, 0)
           AS change_percent
FROM commits
WINDOW history AS (PARTITION BY env, tool, job, dataset ORDER BY first_start, git_commit)
