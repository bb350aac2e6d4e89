WITH deciding AS (
    SELECT * FROM log_changes QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY change_id DESC) = 1
)
SELECT log_id, server, command_type, start_time, end_time, error_number, error_message, 'KEPT' AS origin
FROM command_log ANTI JOIN deciding USING (log_id)
UNION ALL
SELECT log_id, server, command_type, start_time, end_time, error_number, error_message,
       if(log_id IN (SELECT log_id FROM command_log), 'REPLACED', 'ADDED')
FROM deciding WHERE operation <> 'DELETE'
