-- The scope of valid jobs, with everything about job and statistic that planning needs.
SELECT c.*, s.*, coalesce(j.modification_threshold, 5000) AS threshold, j.stale_hours, j.batch_limit, j.critical_first,
       j.critical_sample_percent, j.first_time_cap_rows, upper(trim(j.filtered_mode, E' \t\r\n')) AS filtered_mode,
       EXISTS (SELECT 1 FROM job_list_entries e WHERE e.job_id = j.job_id AND e.list_name = 'critical_tables'
               AND c.table_text LIKE e.entry) AS is_critical
FROM job_candidate_scope JOIN catalog_rows c USING (stat_id) JOIN job_settings s USING (job_id)
JOIN maintenance_jobs j USING (job_id)
WHERE s.valid
