SELECT server, reason AS stop_reason, runs, 100 * runs / sum(runs) OVER (PARTITION BY server) AS share_pct, last_seen,
       reason = 'TIME_LIMIT' AND 5 * runs > 4 * sum(runs) OVER (PARTITION BY server) AS time_limit_exhausted,
       time_limit_exhausted AND NOT any_parallel AS parallel_opportunity,
       runs >= 2 AND reason IN ('TEMPDB_PRESSURE', 'AG_REDO_QUEUE', 'LOG_SPACE_HIGH', 'IO_CORRUPTION', 'FAIL_FAST',
                                'CONSECUTIVE_FAILURES', 'BATCH_LIMIT') AS recurring_safety_stop
FROM (
    SELECT server, if(is_killed, 'KILLED', coalesce(stop_reason, 'UNKNOWN')) AS reason, count(*) AS runs,
           max(start_time) AS last_seen, bool_or(is_parallel) AS any_parallel
    FROM runs GROUP BY ALL
)
