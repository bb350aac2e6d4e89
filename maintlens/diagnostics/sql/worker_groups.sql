SELECT server, first_run_label, count(*) AS workers, min(start_time) AS start_time, max(end_time) AS end_time,
       sum(stats_processed)::BIGINT AS processed, max(stats_found) AS found,
       100 * processed / nullif(found, 0) AS completion_pct
FROM group_members JOIN runs USING (server, run_label) GROUP BY server, first_run_label
