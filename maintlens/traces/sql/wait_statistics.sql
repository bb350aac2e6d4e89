SELECT server, wait_type, count(*) AS wait_count, (sum(duration) // 1000)::BIGINT AS total_duration_ms,
       trunc(avg(duration) / 1000)::BIGINT AS avg_duration_ms,
       row_number() OVER (PARTITION BY server ORDER BY total_duration_ms DESC, wait_type) AS wait_rank
FROM buffered_events WHERE event_name = 'wait_completed' GROUP BY server, wait_type
