SELECT *, CASE WHEN scored_updates = 0 AND (priority_updates > 0 OR skipped_runs > 0) THEN 'QS_NOT_EFFECTIVE'
               WHEN scored_updates = 0 THEN 'NO_EVIDENCE' WHEN parallel_runs = runs THEN 'QS_PARALLEL_UNRELIABLE'
               ELSE 'EFFECTIVE' END AS verdict
FROM (
    SELECT server, count(DISTINCT run_label) AS runs, count(DISTINCT run_label) FILTER (is_parallel) AS parallel_runs,
           count(DISTINCT run_label) FILTER (try_cast(summary['QSEnrichmentSkipped'] AS BIGINT) > 0) AS skipped_runs,
           count(*) FILTER (NOT is_mop_up) AS priority_updates,
           count(*) FILTER (NOT is_mop_up AND scored) AS scored_updates
    FROM runs LEFT JOIN updates USING (server, run_label) WHERE sort_order = 'QUERY_STORE' GROUP BY server
)
