SELECT *, greatest(run_ms - update_ms - idle_ms, 0) AS overhead_ms,
       100 * overhead_ms / nullif(run_ms, 0) AS overhead_pct,
       coalesce(overhead_pct > 40 AND run_ms >= 300000, false) AS excessive
FROM (
    SELECT server, run_label, duration_ms AS run_ms, updates, update_ms,
           list_sum([coalesce(try_cast(summary[name] AS BIGINT), 0)
                     FOR name IN ['DelayWaitMs', 'AgRedoWaitMs', 'RetryBackoffMs', 'QueueClaimMs']])::BIGINT AS idle_ms,
           version_key >= [3, 8, 5] AS idle_measured
    FROM runs_with_totals WHERE is_timed
)
