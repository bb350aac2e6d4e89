WITH ordered AS (
    SELECT *, lag(sort_order) OVER (PARTITION BY server ORDER BY run_number) AS previous_order
    FROM runs_with_totals WHERE sort_order IS NOT NULL
), switches AS (
    SELECT server, min(run_number) AS switch_number, arg_min(run_label, run_number) AS switch_run,
           min(start_time) AS switched_at
    FROM ordered WHERE sort_order = 'QUERY_STORE' AND previous_order <> 'QUERY_STORE' GROUP BY server
)
SELECT server, if(run_number < switch_number, 'BEFORE', 'AFTER') AS period, switch_run, switched_at, count(*) AS runs,
       100 * sum(scored_updates) / nullif(sum(updates), 0) AS coverage_pct,
       sum(update_ms) / nullif(sum(timed_updates), 0) AS avg_update_ms,
       100 * sum(early_high_cpu) / nullif(sum(placed_high_cpu), 0) AS first_quartile_pct,
       avg(own_completion_pct) AS avg_completion_pct
FROM ordered JOIN switches USING (server) GROUP BY ALL
