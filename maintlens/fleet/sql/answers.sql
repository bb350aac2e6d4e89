-- Each server's last successful call of a sweep.
SELECT * FROM named_calls WHERE server IS NOT NULL AND error_text IS NULL
QUALIFY call_id = max(call_id) OVER (PARTITION BY sweep_id, server)
