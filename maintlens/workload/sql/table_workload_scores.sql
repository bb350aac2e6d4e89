WITH totals AS (
    SELECT plan_id, sum(executions) AS executed,
           [sum(cpu_ms), sum(duration_ms), sum(logical_reads), sum(physical_reads), sum(executions),
            sum(memory_grant_kb), sum(tempdb_pages),
            sum(list_sum([w.wait_ms FOR w IN waits IF w.wait_category IN (5, 6, 17, 21)])),
            sum(list_sum([w.wait_ms FOR w IN waits IF w.wait_category = 1])), sum(cpu_ms), sum(memory_grant_kb)] AS sums
    FROM plan_runtime WHERE last_execution_time >= '2025-03-25' AND last_execution_time < '2025-04-01'
    GROUP BY plan_id HAVING sum(executions) >= 100
), measured AS (
    SELECT plan_id, executed, coalesce(unnest(sums), 0) AS total,
           unnest(['CPU', 'DURATION', 'READS', 'PHYSICAL_READS', 'EXECUTIONS', 'MEMORY_GRANT', 'TEMPDB_SPILLS', 'WAITS',
                   'WAIT_CPU', 'AVG_CPU', 'AVG_MEMORY']) AS metric
    FROM totals
), kept AS (
    SELECT m.* FROM measured m JOIN query_plans p USING (plan_id)
    QUALIFY row_number() OVER (
        PARTITION BY server, lower(database_name), metric
        ORDER BY total / if(starts_with(metric, 'AVG_'), executed, 1) DESC, plan_id
    ) <= 500
)
SELECT server, database_name, schema_name, object_name, metric, count(*) AS plan_count,
       sum(total) / if(starts_with(metric, 'AVG_'), sum(executed), 1) AS score
FROM kept JOIN plan_references USING (plan_id) GROUP BY server, database_name, schema_name, object_name, metric
