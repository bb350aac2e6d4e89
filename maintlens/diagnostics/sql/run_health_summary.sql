SELECT server, count(*) AS total_runs, count(*) FILTER (is_killed) AS killed_runs,
       count(*) FILTER (stop_reason = 'TIME_LIMIT') AS time_limit_runs,
       count(*) FILTER (NOT is_gradable) AS by_design_stops,
       avg(duration_ms / 1000) FILTER (is_timed) AS avg_duration_sec, avg(completion_pct) AS avg_completion_pct,
       sum(r.updates)::BIGINT AS updates, sum(r.failed_updates)::BIGINT AS failed_updates,
       100 * sum(scored_updates) / nullif(sum(r.updates), 0) AS coverage_pct, max(start_time) AS last_start
FROM runs_with_totals r LEFT JOIN run_completion USING (server, run_label) GROUP BY server
