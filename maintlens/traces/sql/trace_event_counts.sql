SELECT server, event_name, count(*) AS event_count, count(DISTINCT session_id) AS sessions,
       min(event_time) AS first_time,
       max(event_time) AS last_time, row_number() OVER (PARTITION BY server ORDER BY count(*) DESC, event_name)
           AS count_rank
FROM buffered_events GROUP BY server, event_name
