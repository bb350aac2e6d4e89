-- Leaves out score and grade.
SELECT server, unnest(['COMPLETION', 'RELIABILITY', 'SPEED', 'WORKLOAD FOCUS', 'OVERALL']) AS category,
       unnest([30, 25, 20, 25, 100]) AS weight, unnest(measures) AS measure,
       unnest([capped, false, false, false, false]) AS budget_capped
FROM (
    SELECT server, 5 * count(*) FILTER (stop_reason = 'TIME_LIMIT') > 4 * count(*) AS capped,
           [avg(completion_pct), avg(if(is_killed, 0, 100)) FILTER (is_gradable),
            sum(update_ms) FILTER (is_gradable) / nullif(sum(timed_updates) FILTER (is_gradable), 0) / 1000,
            100 * sum(scored_updates) FILTER (is_gradable) / nullif(sum(updates) FILTER (is_gradable), 0), NULL]
                AS measures
    FROM runs_with_totals LEFT JOIN run_completion USING (server, run_label) GROUP BY server HAVING bool_or(is_gradable)
)
