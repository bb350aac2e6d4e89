SELECT job_id, stat_id, is_critical,
       CASE WHEN is_critical AND critical_sample_percent IS NOT NULL THEN 'CRITICAL'
            WHEN longest_ms / 60000 > long_running_minutes THEN 'ADAPTIVE'
            WHEN sample_percent = 100 AND successes IS NULL AND table_rows > first_time_cap_rows THEN 'FIRST_TIME_CAP'
            ELSE 'JOB' END AS rule,
       CASE rule WHEN 'CRITICAL' THEN critical_sample_percent WHEN 'JOB' THEN sample_percent
            ELSE coalesce(list_max([p FOR p IN range(1, 11) IF coalesce(table_rows, 0) * p <= 1000000000]), 1)::INT
       END AS rate
FROM valid_scope
LEFT JOIN (
    SELECT server, database_name, schema_name, object_name, statistics_name, count(*) AS successes,
           max(duration_ms) AS longest_ms
    FROM updates WHERE succeeded GROUP BY ALL
) USING (server, database_name, schema_name, object_name, statistics_name)
