SELECT server, run_label, database_name, sum(rise)::BIGINT AS failure_delta, count(*) AS plans,
       first(plan_id ORDER BY rise DESC, plan_id) AS worst_plan_id,
       first(reason ORDER BY rise DESC, plan_id) AS failure_reason
FROM (
    SELECT server, run_label, lower(database_name) AS database_name, plan_id,
           max(failure_count) FILTER (phase = 'AFTER') - max(failure_count) FILTER (phase = 'BEFORE') AS rise,
           min(failure_reason) FILTER (phase = 'AFTER') AS reason
    FROM forced_plan_snapshots WHERE coalesce(forcing_type, 1) = 1 GROUP BY ALL
)
WHERE rise > 0 GROUP BY ALL
