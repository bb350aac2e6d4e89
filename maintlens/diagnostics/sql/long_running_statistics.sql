SELECT server,
       row_number() OVER (
           PARTITION BY server ORDER BY avg(duration_ms) DESC, database_name, schema_name, object_name, statistics_name
       ) AS slow_rank,
       database_name, schema_name, object_name, statistics_name, count(*) AS updates,
       avg(duration_ms) / 1000 AS avg_duration_sec, max(duration_ms) / 1000 AS max_duration_sec,
       avg(sample_percent) AS avg_sample_pct, if(avg_sample_pct IS NULL, 'UNAVAILABLE', 'AVAILABLE')
           AS sample_data_status
FROM updates WHERE duration_ms IS NOT NULL GROUP BY server, database_name, schema_name, object_name, statistics_name
HAVING avg(duration_ms) > 600000 QUALIFY slow_rank <= 20
