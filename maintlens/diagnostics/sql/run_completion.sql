SELECT server, run_label,
       CASE WHEN is_killed THEN 'KILLED'
            WHEN stop_reason = 'PARALLEL_COMPLETE' AND stats_remaining = 0 THEN 'DRAINED'
            WHEN stop_reason = 'PARALLEL_COMPLETE' AND is_timed AND is_parallel THEN 'GROUP' ELSE 'OWN' END AS basis,
       CASE basis WHEN 'DRAINED' THEN 100 WHEN 'GROUP' THEN g.completion_pct
            WHEN 'OWN' THEN 100 * stats_processed / nullif(stats_found, 0) END AS completion_pct
FROM runs LEFT JOIN group_members USING (server, run_label) LEFT JOIN worker_groups g USING (server, first_run_label)
WHERE is_gradable
