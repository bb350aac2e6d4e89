SELECT log_id, server, database_name, schema_name, object_name, statistics_name, start_time, run_label, position,
       duration_ms, CASE WHEN failed THEN 'FAILED' WHEN end_time IS NULL THEN 'OPEN' ELSE 'SUCCEEDED' END AS status,
       quartile, is_mop_up
FROM updates
