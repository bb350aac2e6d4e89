SELECT d.log_id, d.server, d.start_time AS denied_at,
       try_cast(d.field['DeniedSessionId'] AS BIGINT) AS denied_session,
       try_cast(d.field['HolderSessionId'] AS BIGINT) AS holder_session,
       try_cast(d.field['LockAcquiredAt'] AS TIMESTAMP) AS lock_acquired_at,
       CASE WHEN epoch_us(denied_at) - epoch_us(lock_acquired_at) BETWEEN 0 AND 2147483647999
            THEN (epoch_us(denied_at) - epoch_us(lock_acquired_at)) // 1000 END AS held_ms,
       CASE WHEN r.end_time IS NULL OR r.end_time >= denied_at THEN r.run_label END AS blocking_run
FROM (SELECT * FROM log_rows WHERE command_type = 'RUN_DENIED') d
LEFT JOIN runs r ON r.server = d.server AND r.start_time <= d.start_time
QUALIFY row_number() OVER (PARTITION BY d.log_id ORDER BY r.run_number DESC) = 1
