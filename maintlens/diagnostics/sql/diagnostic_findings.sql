-- Leaves out the wording.
WITH hit AS (
    SELECT server, 'KILLED_RUNS' AS category, 1 AS severity_rank, 1 AS hits FROM runs WHERE is_killed
    UNION ALL SELECT server, 'REPEATED_FAILURES', 1, 1 FROM updates WHERE failed
              GROUP BY server, database_name, schema_name, object_name, statistics_name HAVING count(*) >= 3
    UNION ALL SELECT server, 'TIME_LIMIT_EXHAUSTION', 1, runs FROM stop_reason_shares WHERE time_limit_exhausted
    UNION ALL SELECT server, verdict, if(verdict = 'SILENT_NOOP_RUN', 1, 3), 1 FROM silent_noop_runs
    UNION ALL SELECT server, 'DEGRADING_THROUGHPUT', if(severity = 'CRITICAL', 1, 2), 1
              FROM degrading_throughput WHERE severity IS NOT NULL
    UNION ALL SELECT server, 'LONG_RUNNING_STATS', 2, 1 FROM updates
              GROUP BY server, database_name, schema_name, object_name, statistics_name HAVING avg(duration_ms) > 600000
    UNION ALL SELECT server, 'OVERLAPPING_RUNS', 2, 1 FROM overlapping_runs WHERE NOT both_parallel
    UNION ALL SELECT server, 'PERPETUALLY_SKIPPED', 2, 1 FROM perpetually_skipped
    UNION ALL SELECT server, 'RECURRING_SAFETY_STOP', 2, 1 FROM stop_reason_shares WHERE recurring_safety_stop
    UNION ALL SELECT server, 'PRIORITY_PASS_EMPTY', 2, 1 FROM mop_up_effectiveness WHERE priority_pass_empty
    UNION ALL SELECT server, 'CRITICAL_TABLES_NO_MATCH', 2, 1 FROM critical_table_coverage WHERE no_match
    UNION ALL SELECT server, verdict, 2, 1 FROM stale_backlog WHERE verdict = 'STALE_BACKLOG'
    UNION ALL SELECT server, verdict, if(verdict = 'QS_NOT_EFFECTIVE', 2, 3), 1
              FROM workload_priority_effect WHERE starts_with(verdict, 'QS_')
    UNION ALL SELECT server, 'UNUSED_FEATURES', 3, 1 FROM unused_features
)
SELECT server, category, ['CRITICAL', 'WARNING', 'INFO'][severity_rank] AS severity, severity_rank,
       sum(hits)::BIGINT AS hits
FROM hit GROUP BY ALL
