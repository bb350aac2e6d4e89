SELECT * EXCLUDE (run_number, span_us),
       CASE WHEN span_us BETWEEN 0 AND 2147483647999 THEN span_us // 1000 END AS time_to_critical_ms,
       time_to_critical_ms - lag(time_to_critical_ms) OVER (PARTITION BY server ORDER BY run_number)
           AS delta_vs_prior_ms
FROM (
    SELECT server, run_label, run_number, own_completion_pct AS completion_pct, coverage_pct,
           count(u.log_id) AS high_cpu_updates,
           count(*) FILTER (u.succeeded AND u.end_time <= r.start_time + INTERVAL 60 SECONDS) AS first_minute,
           max(epoch_us(u.end_time) - epoch_us(r.start_time)) FILTER (u.succeeded) AS span_us
    FROM runs_with_totals r LEFT JOIN (SELECT * FROM updates WHERE is_high_cpu) u USING (server, run_label)
    WHERE NOT is_killed AND r.start_time >= '2025-03-18' AND r.start_time < '2025-04-01'
    GROUP BY ALL
)
