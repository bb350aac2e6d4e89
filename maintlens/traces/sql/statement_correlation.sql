SELECT s.event_id AS start_event_id, e.event_id AS end_event_id, s.server, s.session_id, s.event_time AS start_time,
       e.event_time AS end_time, (epoch_us(e.event_time) - epoch_us(s.event_time)) // 1000 AS duration_ms,
       left(s.sql_text, 200) AS sql_text,
       e.event_id IS NOT NULL AND row_number() OVER (PARTITION BY s.event_id ORDER BY e.event_time, e.event_id) = 1
           AS is_nearest
FROM (SELECT * FROM distinct_events WHERE event_name = 'sp_statement_starting' AND about_statistics) s
LEFT JOIN (SELECT * FROM distinct_events WHERE event_name = 'sp_statement_completed' AND about_statistics) e
       ON e.server = s.server AND e.session_id = s.session_id AND e.statement = s.statement
           AND e.event_time >= s.event_time
