SELECT server, run_label, start_time, own_completion_pct AS completion_pct, updates, failed_updates, update_ms,
       coverage_pct, max(start_time) OVER (PARTITION BY server) AS max_start_time
FROM runs_with_totals WHERE NOT is_killed
