SELECT *, coverage_pct - lag(coverage_pct) OVER weeks AS coverage_drift,
       CASE sign(first_quartile_pct - lag(first_quartile_pct) OVER weeks)
            WHEN 1 THEN 'IMPROVING' WHEN -1 THEN 'DECLINING' WHEN 0 THEN 'STABLE' END AS trend_direction
FROM (
    SELECT server, date_trunc('week', start_time)::DATE AS week_start, count(*) AS runs,
           sum(placed_high_cpu)::BIGINT AS high_cpu_updates,
           100 * sum(early_high_cpu) / nullif(sum(placed_high_cpu), 0) AS first_quartile_pct,
           100 * sum(scored_updates) / sum(updates) AS coverage_pct
    FROM runs_with_totals WHERE updates > 0 GROUP BY ALL
)
WINDOW weeks AS (PARTITION BY server ORDER BY week_start)
