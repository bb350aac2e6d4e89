SELECT *, count(*) FILTER (status = 'Complete') OVER (PARTITION BY sweep_id) AS servers_completed,
       count(*) FILTER (status = 'Failed') OVER (PARTITION BY sweep_id) AS servers_failed,
       (SELECT count(*) FROM named_calls c WHERE c.sweep_id = s.sweep_id AND c.server IS NULL) AS blank_entries
FROM (
    SELECT sweep_id, server, count(*) AS calls, count(DISTINCT server_entry) AS spellings,
           if(bool_or(error_text IS NULL), 'Complete', 'Failed') AS status,
           max(call_id) FILTER (error_text IS NULL) AS answer_call_id, sum(elapsed_seconds) AS seconds,
           if(status = 'Failed', arg_max(error_text, call_id), NULL) AS last_error
    FROM named_calls WHERE server IS NOT NULL GROUP BY sweep_id, server
) s
