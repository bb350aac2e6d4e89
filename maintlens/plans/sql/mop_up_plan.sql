SELECT job_id, stat_id, row_number() OVER queue AS position, coalesce(estimate_ms, 0) AS cost_ms,
       (sum(coalesce(estimate_ms, 0)) OVER queue)::BIGINT AS cumulative_ms, left_ms,
       left_ms IS NULL OR cumulative_ms <= left_ms AS fits
FROM valid_scope
JOIN (SELECT job_id, budget_ms - planned_ms AS left_ms FROM maintenance_plan_summary WHERE remaining = 0) USING (job_id)
ANTI JOIN maintenance_plan USING (job_id, stat_id)
LEFT JOIN duration_estimates USING (server, database_name, schema_name, object_name, statistics_name)
WHERE mop_up_pass = 'Y' AND (left_ms IS NULL OR left_ms >= 60000) AND modification_counter > 0
WINDOW queue AS (PARTITION BY job_id ORDER BY modification_counter DESC, stat_id)
