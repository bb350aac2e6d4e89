SELECT * FROM (
    SELECT server, run_label,
           CASE WHEN normal AND stats_processed = 0
                     AND NOT EXISTS (SELECT 1 FROM runs o WHERE o.server = r.server AND o.is_timed
                         AND o.stats_processed > 0
                                     AND o.start_time <= r.end_time AND r.start_time <= o.end_time)
                     AND NOT EXISTS (SELECT 1 FROM updates u WHERE u.server = r.server
                                     AND u.start_time BETWEEN r.start_time AND r.end_time) THEN 'SILENT_NOOP_RUN'
                WHEN normal AND stats_processed IS NULL THEN 'NOOP_UNCONFIRMED'
                WHEN stop_reason = 'AG_SECONDARY' AND stats_found = 0 THEN 'AG_SECONDARY_BY_DESIGN' END AS verdict,
           start_time, duration_ms, is_parallel, version, stats_found, stats_remaining
    FROM (
        SELECT *, is_timed AND stop_reason IN ('COMPLETED', 'PARALLEL_COMPLETE') AND stats_found > 0 AS normal FROM runs
    ) r
)
WHERE verdict IS NOT NULL
