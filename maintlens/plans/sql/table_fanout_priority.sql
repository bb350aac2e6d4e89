SELECT server, database_name, schema_name, object_name, count(*) AS candidates, min(priority) AS best_priority,
       sum(coalesce(estimate_ms, 0))::BIGINT AS estimated_ms,
       row_number() OVER (
           PARTITION BY server ORDER BY best_priority, estimated_ms DESC, database_name, schema_name, object_name
       ) AS table_priority
FROM (
    SELECT *, rank() OVER (PARTITION BY server ORDER BY modification_counter DESC) AS priority
    FROM catalog_rows WHERE modification_counter >= 5000
)
LEFT JOIN duration_estimates USING (server, database_name, schema_name, object_name, statistics_name)
GROUP BY server, database_name, schema_name, object_name
