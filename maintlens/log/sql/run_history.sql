SELECT s.log_id AS start_log_id, e.log_id AS end_log_id, s.server, s.field['RunLabel'] AS run_label, s.start_time,
       if(e.log_id IS NULL, 'KILLED', 'Completed') AS status, e.field['StopReason'] AS stop_reason,
       try_cast(e.field['StatsProcessed'] AS BIGINT) AS processed,
       try_cast(e.field['StatsRemaining'] AS BIGINT) AS remaining
FROM (SELECT * FROM log_rows WHERE command_type = 'RUN_START') s
LEFT JOIN (SELECT * FROM log_rows WHERE command_type = 'RUN_END') e
       ON e.server = s.server AND e.field['RunLabel'] = s.field['RunLabel']
