SELECT server, run_label, start_time, end_time, duration_ms, is_killed, version, time_limit, stop_reason, stats_found,
       stats_processed, stats_remaining, updates, failed_updates, coverage_pct,
       row_number() OVER (PARTITION BY server ORDER BY run_number DESC) AS recency
FROM runs_with_totals
