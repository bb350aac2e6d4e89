SELECT r.server, r.run_label, (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(r.start_time)) // 1000 AS elapsed_ms,
       count(u.end_time) AS closed_updates,
       arg_max(u.log_id, u.update_number) FILTER (u.end_time IS NULL) AS current_log_id,
       max(try_cast(u.field['QueueTotal'] AS BIGINT)) AS total,
       greatest(closed_updates, max(try_cast(u.field['GlobalStatsDone'] AS BIGINT)) FILTER (r.is_parallel)) AS done,
       CASE WHEN closed_updates >= 5 AND total IS NOT NULL
           THEN greatest(total - done, 0) * avg(u.duration_ms) END AS eta_ms
FROM runs r LEFT JOIN updates u USING (server, run_label)
WHERE r.end_log_id IS NULL AND r.start_time >= '2025-03-31' AND r.start_time < '2025-04-01'
GROUP BY r.server, r.run_label, r.start_time
