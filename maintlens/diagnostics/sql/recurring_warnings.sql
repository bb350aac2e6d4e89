SELECT server, code, count(DISTINCT run_label) AS runs, min(start_time) AS first_seen, max(start_time) AS last_seen,
       count(*) OVER (PARTITION BY code) AS fleet_servers,
       if(code IN ('LOW_UPTIME', 'BACKUP_RUNNING', 'AG_REDO_ELEVATED', 'TEMPDB_LOW', 'LOG_SPACE_HIGH', 'IO_CORRUPTION',
                   'CONSECUTIVE_FAILURES_ELEVATED', 'QS_FORCED_PLAN_FAILURE_DELTA'), 'WARNING', 'INFO') AS severity
FROM (SELECT server, run_label, start_time, unnest(warning_codes) AS code FROM runs)
WHERE code <> '' GROUP BY server, code HAVING count(DISTINCT run_label) >= 2
