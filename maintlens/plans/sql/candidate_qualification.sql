SELECT job_id, stat_id, effective_counter, coalesce(score, 0) AS workload_score,
       CASE WHEN last_updated IS NULL AND table_rows > 0 THEN 'NEVER_UPDATED' WHEN drift > 2 THEN 'FILTERED_DRIFT'
            WHEN score > 0 THEN 'QUERY_STORE_PRIORITY' WHEN effective_counter >= threshold THEN 'THRESHOLD'
            ELSE 'STALE' END AS reason
FROM valid_scope JOIN effective_counters USING (stat_id)
LEFT JOIN (SELECT *, metric AS query_store FROM table_workload_scores)
     USING (server, database_name, schema_name, object_name, query_store)
WHERE (last_updated IS NULL AND table_rows > 0)
   OR (effective_counter > 0 AND (effective_counter >= threshold
       OR last_updated + to_hours(stale_hours) <= '2025-04-01'))
