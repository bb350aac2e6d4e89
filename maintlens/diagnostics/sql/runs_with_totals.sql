-- Each run with the totals of its updates.
SELECT r.*, coalesce(t.updates, 0) AS updates, coalesce(t.failed_updates, 0) AS failed_updates,
       coalesce(t.scored_updates, 0) AS scored_updates, coalesce(t.update_ms, 0) AS update_ms, t.timed_updates,
       coalesce(t.placed_high_cpu, 0) AS placed_high_cpu, t.early_high_cpu,
       100 * t.scored_updates / t.updates AS coverage_pct,
       100 * r.stats_processed / nullif(r.stats_found, 0) AS own_completion_pct
FROM runs r
LEFT JOIN (
    SELECT server, run_label, count(*) AS updates, count(*) FILTER (failed) AS failed_updates,
           count(*) FILTER (scored) AS scored_updates, sum(duration_ms)::BIGINT AS update_ms,
           count(duration_ms) AS timed_updates, count(quartile) FILTER (is_high_cpu) AS placed_high_cpu,
           count(*) FILTER (is_high_cpu AND quartile = 1) AS early_high_cpu
    FROM updates GROUP BY ALL
) t USING (server, run_label)
