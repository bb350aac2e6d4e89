WITH recent AS (
    SELECT *, field['RunLabel'] AS run_label FROM log_rows WHERE start_time >= '2025-03-02'
        AND start_time < '2025-04-01'
)
SELECT server, run_label, 'KILLED' AS stop_reason, TIMESTAMP '2025-04-01' AS closed_at, min(log_id) AS start_log_id,
       arg_min(start_time, log_id) AS started_at, -row_number() OVER (ORDER BY min(log_id)) AS end_log_id
FROM recent WHERE run_label IS NOT NULL AND command_type IN ('RUN_START', 'RUN_END')
GROUP BY server, run_label
HAVING bool_and(command_type = 'RUN_START') AND started_at < '2025-03-31'
