SELECT server, run_label,
       CASE WHEN NOT is_killed THEN 'COMPLETED' WHEN stop_reason = 'KILLED' OR start_time < '2025-03-31' THEN 'KILLED'
            ELSE 'RUNNING' END AS status,
       start_time, end_time, stop_reason
FROM runs
