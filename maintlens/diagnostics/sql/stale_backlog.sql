SELECT server, count(*) AS runs, count(*) FILTER (stats_remaining > 0) AS backlog_runs,
       count(*) FILTER (in_streak) AS current_streak, last(stats_remaining ORDER BY run_number) AS latest_remaining,
       avg(stats_remaining) AS avg_remaining,
       CASE WHEN count(*) FILTER (stats_processed = 0) = count(*) THEN 'NOOP_ONLY'
            WHEN current_streak >= 3 THEN 'STALE_BACKLOG' ELSE 'CLEAR' END AS verdict
FROM (
    SELECT *, bool_and(coalesce(stats_remaining > 0, false)) OVER (PARTITION BY server ORDER BY run_number DESC)
        AS in_streak
    FROM runs WHERE NOT is_killed
)
GROUP BY server
