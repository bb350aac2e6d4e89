WITH lists AS (
    SELECT job_id, list(entry) FILTER (list_name = 'statistics_list') AS direct,
           list(entry) FILTER (list_name = 'table_list') AS listed_tables,
           list(entry) FILTER (list_name = 'exclude_tables') AS no_tables,
           list(entry) FILTER (list_name = 'exclude_statistics') AS no_statistics
    FROM job_list_entries GROUP BY job_id
)
SELECT job_id, stat_id, if(direct IS NULL, 'DISCOVERY', 'DIRECT') AS source
FROM job_database_selection JOIN maintenance_jobs USING (job_id, server) JOIN lists USING (job_id)
JOIN catalog_rows USING (server, database_name)
WHERE coalesce(list_contains(direct, table_text || '.' || statistics_name), list_contains(listed_tables, table_text),
    true)
  AND list_bool_or([table_text LIKE pattern FOR pattern IN no_tables]) IS NOT TRUE
  AND list_bool_or([statistics_name LIKE pattern FOR pattern IN no_statistics]) IS NOT TRUE
  AND CASE upper(trim(target_norecompute, E' \t\r\n')) WHEN 'Y' THEN no_recompute WHEN 'N' THEN NOT no_recompute
           ELSE true END
  AND CASE upper(trim(filtered_mode, E' \t\r\n')) WHEN 'ONLY' THEN stat_filter IS NOT NULL
           WHEN 'EXCLUDE' THEN stat_filter IS NULL ELSE true END
  AND (skip_cci AND has_cci) IS NOT TRUE AND (skip_ncci AND has_ncci) IS NOT TRUE AND is_stretched IS NOT TRUE
