SELECT server, database_name, schema_name, object_name, statistics_name, count(*) AS updates,
       arg_min(sample_percent, update_number) AS first_pct, arg_max(sample_percent, update_number) AS last_pct,
       min(sample_percent) AS lowest_pct, count(*) FILTER (step < 0) AS drops, count(*) FILTER (step > 0) AS rises,
       last_pct <= 10 AND 2 * last_pct <= first_pct AS critical
FROM (
    SELECT *, sample_percent - lag(sample_percent) OVER (
               PARTITION BY server, database_name, schema_name, object_name, statistics_name ORDER BY update_number
           ) AS step
    FROM updates WHERE succeeded AND sample_percent IS NOT NULL
)
GROUP BY server, database_name, schema_name, object_name, statistics_name HAVING last_pct < first_pct
