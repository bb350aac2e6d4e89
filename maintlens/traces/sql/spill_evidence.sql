SELECT server, event_name AS spill_event,
       if(event_name = 'sort_warning', 'PRIMARY (proof)', 'SECONDARY (context)') AS evidence_class,
       event_time AS event_time_utc, session_id, lower(database_name) AS database_name, sort_warning_type,
       left(e.context_info, 256) AS context_info, left(sql_text, 300) AS sql_text,
       CASE WHEN contains(e.context_info, '|Run:') THEN string_split(e.context_info, '|Run:')[-1] END AS run_label
FROM buffered_events e WHERE event_name IN ('sort_warning', 'hash_warning')
