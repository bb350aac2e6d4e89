SELECT log_id, server, database_name, schema_name, object_name, statistics_name, run_label, u.start_time,
       (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(u.start_time)) // 1000 AS open_ms,
       if(r.end_log_id IS NULL AND u.start_time >= '2025-03-31', 'RUNNING', 'ABANDONED') AS state
FROM updates u LEFT JOIN runs r USING (server, run_label)
WHERE u.end_time IS NULL AND u.start_time < '2025-04-01'
