SELECT server, wait_type, date_trunc('hour', event_time) AS window_start, count(*) AS wait_count,
       (sum(duration_us) // 1000)::BIGINT AS total_duration_ms,
       trunc(avg(duration_us) / 1000)::BIGINT AS avg_duration_ms,
       max(duration_us) // 1000 AS max_duration_ms
FROM distinct_events WHERE is_long_wait GROUP BY ALL
