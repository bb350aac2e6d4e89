WITH listed AS (
    SELECT server, database_name, bool_or(is_system_database) AS is_system, bool_or(in_availability_group) AS in_group,
           count(*) AS statistics
    FROM catalog_rows GROUP BY ALL
), selectors AS (
    SELECT job_id, starts_with(entry, '-') AS excludes, if(excludes, entry[2:], entry) AS selector
    FROM job_list_entries WHERE list_name = 'database_list'
)
SELECT job_id, database_name, server, statistics
FROM maintenance_jobs JOIN selectors USING (job_id) JOIN listed USING (server)
WHERE CASE selector WHEN 'all_databases' THEN true WHEN 'system_databases' THEN is_system
           WHEN 'user_databases' THEN NOT is_system WHEN 'availability_group_databases' THEN in_group
           ELSE database_name LIKE selector END
GROUP BY ALL HAVING NOT bool_or(excludes)
