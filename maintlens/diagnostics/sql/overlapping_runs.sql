SELECT a.server, a.run_label AS first_run, b.run_label AS second_run,
       greatest(a.start_time, b.start_time) AS overlap_start, least(a.end_time, b.end_time) AS overlap_end,
       (epoch_us(overlap_end) - epoch_us(overlap_start)) // 1000 AS overlap_ms,
       a.is_parallel AND b.is_parallel AS both_parallel
FROM runs a JOIN runs b ON a.server = b.server AND a.run_number < b.run_number
WHERE a.is_timed AND b.is_timed AND a.start_time <= b.end_time AND b.start_time <= a.end_time
