SELECT event_id, log_id, event_name AS spill_event, event_time + to_minutes(utc_offset_minutes) AS event_time_local,
       session_id, l.server, l.database_name, schema_name, object_name, statistics_name, start_time, end_time,
       left(command, 300) AS command
FROM distinct_events e JOIN log_rows l ON l.server = e.server AND l.database_name = lower(e.database_name)
WHERE event_name IN ('sort_warning', 'hash_warning') AND about_statistics AND command_type = 'UPDATE_STATISTICS'
  AND event_time_local BETWEEN start_time AND coalesce(end_time, TIMESTAMP '2025-04-01')
