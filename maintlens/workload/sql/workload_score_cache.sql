WITH hit AS (
    SELECT server, database_name, schema_name, object_name, statistics_name, arg_max(log_id, update_number) AS log_id,
           arg_max(try_cast(field['QSPriorityBoost'] AS BIGINT), update_number) AS boost
    FROM updates
    WHERE start_time >= '2025-03-25' AND start_time < '2025-04-01' AND field['QSMetric'] = 'CPU'
      AND try_cast(field['QSPriorityBoost'] AS BIGINT) IS NOT NULL
    GROUP BY ALL
)
SELECT stat_id, CASE WHEN log_id IS NOT NULL THEN 'CACHE' WHEN live.score IS NOT NULL THEN 'LIVE'
    ELSE 'NONE' END AS source,
       coalesce(boost, live.score::BIGINT, 0) AS score, log_id AS cache_log_id
FROM catalog_rows
LEFT JOIN hit USING (server, database_name, schema_name, object_name, statistics_name)
LEFT JOIN (SELECT * FROM table_workload_scores WHERE metric = 'CPU') live
     USING (server, database_name, schema_name, object_name)
