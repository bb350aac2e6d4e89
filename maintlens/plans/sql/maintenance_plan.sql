-- Walks down each job's list one statistic at a time. Jobs in RANDOM order aren't stated.
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT job_id, stat_id, batch_limit, budget_seconds * 1000 AS budget_ms, coalesce(estimate_ms, 0) AS cost_ms,
           row_number() OVER (
               PARTITION BY job_id
               ORDER BY (critical_first AND is_critical) IS TRUE DESC,
                        (filtered_mode = 'PRIORITY' AND reason = 'FILTERED_DRIFT') IS TRUE DESC,
                        CASE sort_order WHEN 'MODIFICATION_COUNTER' THEN by_counter WHEN 'ROWS' THEN by_rows
                             WHEN 'PAGE_COUNT' THEN by_pages WHEN 'DAYS_STALE' THEN by_staleness
                             WHEN 'FILTERED_DRIFT' THEN by_drift WHEN 'AUTO_CREATED' THEN by_origin
                             WHEN 'MODIFICATION_VELOCITY' THEN by_velocity WHEN 'QUERY_STORE' THEN -workload_score END,
                        stat_id
           ) AS priority
    FROM candidate_qualification JOIN valid_scope USING (job_id, stat_id) JOIN candidate_rankings USING (stat_id,
        server)
    LEFT JOIN duration_estimates USING (server, database_name, schema_name, object_name, statistics_name)
), walk (job_id, priority, decision, planned, used_ms) AS (
    SELECT DISTINCT job_id, 0::BIGINT, '', 0::BIGINT, 0::BIGINT FROM ranked
    UNION ALL
    SELECT r.job_id, r.priority,
           CASE WHEN w.planned >= r.batch_limit THEN 'BATCH_LIMIT'
                WHEN r.cost_ms > r.budget_ms - w.used_ms THEN 'DEFERRED' ELSE 'PLANNED' END AS outcome,
           w.planned + if(outcome = 'PLANNED', 1, 0), w.used_ms + if(outcome = 'PLANNED', r.cost_ms, 0)
    FROM walk w JOIN ranked r ON r.job_id = w.job_id AND r.priority = w.priority + 1
)
SELECT job_id, stat_id, priority, cost_ms, decision, if(decision = 'PLANNED', planned, NULL) AS sequence_num,
       if(decision = 'PLANNED', used_ms - cost_ms, NULL) AS start_offset_ms
FROM ranked JOIN walk USING (job_id, priority)
