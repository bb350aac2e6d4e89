SELECT start_event_id, server, start_time, if(in_time, end_event_id, NULL) AS end_event_id,
       if(in_time, duration_ms, NULL) AS duration_ms, if(in_time, 'COMPLETED', 'UNMATCHED') AS status
FROM (SELECT *, end_time <= start_time + INTERVAL 5 HOURS AS in_time FROM statement_correlation) c
WHERE is_nearest OR c.end_event_id IS NULL
