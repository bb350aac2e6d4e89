SELECT *, lag(week_start) OVER weeks AS previous_week, killed_runs - lag(killed_runs) OVER weeks AS killed_change,
       processed - lag(processed) OVER weeks AS processed_change,
       remaining - lag(remaining) OVER weeks AS remaining_change
FROM (
    SELECT server, date_trunc('week', start_time)::DATE AS week_start, count(*) AS runs,
           count(*) FILTER (is_killed) AS killed_runs, sum(stats_processed)::BIGINT AS processed,
           sum(stats_remaining)::BIGINT AS remaining
    FROM runs GROUP BY ALL
)
WINDOW weeks AS (PARTITION BY server ORDER BY week_start)
