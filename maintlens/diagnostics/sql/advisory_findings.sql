-- Leaves out severity and wording.
WITH hit AS (
    SELECT server, 'SAMPLE_RATE_DEGRADATION' AS category, 1 AS hits FROM sample_rate_degradation WHERE critical
    UNION ALL SELECT server, 'SUBOPTIMAL_PARAMETERS', 1 FROM suboptimal_parameters WHERE in_latest_run
    UNION ALL SELECT server, 'EXCESSIVE_OVERHEAD', 1 FROM run_overhead WHERE excessive
    UNION ALL SELECT server, 'HIGH_IMPACT_STATS_DEPRIORITIZED', 1 FROM high_cpu_positions WHERE deprioritized
    UNION ALL SELECT server, 'MOPUP_INEFFECTIVE', 1 FROM mop_up_effectiveness WHERE ineffective
    UNION ALL SELECT server, 'LOCK_TIMEOUT_INEFFECTIVE', 1 FROM contended_tables WHERE server_timeouts >= 3
    UNION ALL SELECT server, 'PARAMETER_CHURN', 1 FROM parameter_change_history WHERE server_changes >= 10
    UNION ALL SELECT server, 'RECURRING_RUNTIME_WARNING', 1 FROM recurring_warnings
    UNION ALL SELECT server, 'RUN_HEALTH_TREND', 1 FROM weekly_health_trend
              QUALIFY week_start = max(week_start) OVER (PARTITION BY server) AND previous_week IS NOT NULL
    UNION ALL SELECT server, 'PARAMETER_HISTORY', 1 FROM parameter_change_history WHERE server_changes < 10
    UNION ALL SELECT server, 'TOP_TABLES', 1 FROM top_tables
    UNION ALL SELECT server, 'VERSION_HISTORY', 1 FROM version_history
    UNION ALL SELECT server, 'QS_EFFICACY', 1 FROM efficacy_run_detail WHERE high_cpu_updates > 0
    UNION ALL SELECT server, 'QS_INFLECTION', 1 FROM priority_inflection WHERE period = 'AFTER'
    UNION ALL SELECT server, 'QS_PERFORMANCE_TREND', 1 FROM run_health_summary
    UNION ALL SELECT server, 'WORKLOAD_CONCENTRATION', 1 FROM workload_concentration
    UNION ALL SELECT server, 'FAILURE_CLUSTERING', 1 FROM failure_clustering WHERE share_pct > 50 AND failures >= 3
    UNION ALL SELECT server, 'QS_COVERAGE_DRIFT', 1 FROM efficacy_weekly_trend
              QUALIFY week_start = max(week_start) OVER (PARTITION BY server) AND coverage_drift <= -10
    UNION ALL SELECT server, 'PARALLEL_OPPORTUNITY', runs FROM stop_reason_shares WHERE parallel_opportunity
    UNION ALL SELECT server, 'MOPUP_MISSING_PAGECOUNT', 1 FROM mop_up_effectiveness WHERE missing_page_count > 0
    UNION ALL SELECT server, 'HEAP_TIME_BUDGET', heap_tables FROM heap_time_share WHERE over_budget
    UNION ALL SELECT server, 'CRITICAL_TABLES_COVERAGE', 1 FROM critical_table_coverage WHERE NOT no_match
)
SELECT server, category, sum(hits)::BIGINT AS hits FROM hit GROUP BY ALL
