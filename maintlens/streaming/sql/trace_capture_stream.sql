SELECT event_id, server, event_name, event_time, session_id, lower(database_name) AS database_name,
       duration_us // 1000 AS duration_ms, cpu_time_us // 1000 AS cpu_ms, logical_reads, wait_type,
       left(e.sql_text, 200) AS sql_text
FROM distinct_events e
WHERE event_name IN ('sp_statement_starting', 'sql_statement_starting', 'sort_warning', 'hash_warning')
    AND about_statistics
   OR event_name = 'sp_statement_completed' AND (about_statistics OR e.sql_text ILIKE '%run_stats_upkeep%')
   OR event_name = 'sql_statement_completed' AND about_statistics AND duration_us > 10000000
   OR event_name = 'error_reported' AND (severity >= 11 OR error_number IN (1222, 1205, 3621, 8115))
   OR is_long_wait OR event_name IN ('lock_escalation', 'attention', 'xml_deadlock_report')
