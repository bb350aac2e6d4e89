SELECT server, event_name, event_time, session_id, lower(database_name) AS database_name,
       duration // 1000 AS duration_ms,
       cpu_time // 1000 AS cpu_ms, logical_reads, error_number, wait_type, left(sql_text, 200) AS sql_text, polls,
       first_polled_at
FROM buffered_events
