SELECT job_id, server, job_name, count(stat_id) AS found, count(sequence_num) AS planned, found - planned AS remaining,
       sum(if(decision = 'PLANNED', cost_ms, 0))::BIGINT AS planned_ms, budget_seconds * 1000 AS budget_ms,
       CASE WHEN found = 0 THEN 'NO_QUALIFYING_STATS' WHEN bool_or(decision = 'BATCH_LIMIT') THEN 'BATCH_LIMIT'
            WHEN bool_or(decision = 'DEFERRED') THEN 'TIME_LIMIT' ELSE 'COMPLETED' END AS stop_reason
FROM job_settings JOIN maintenance_jobs USING (job_id) LEFT JOIN maintenance_plan USING (job_id)
WHERE valid GROUP BY job_id, server, job_name, budget_seconds
