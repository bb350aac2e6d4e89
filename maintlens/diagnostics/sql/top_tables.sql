SELECT server,
       row_number() OVER (PARTITION BY server ORDER BY sum(duration_ms) DESC, database_name, schema_name, object_name)
           AS cost_rank,
       database_name, schema_name, object_name, sum(duration_ms)::BIGINT AS total_ms, count(*) AS updates,
       count(DISTINCT statistics_name) AS statistics, max(duration_ms) AS max_ms,
       100 * sum(duration_ms) / nullif(sum(sum(duration_ms)) OVER (PARTITION BY server), 0) AS share_pct,
       if(bool_or(scored), 'AVAILABLE', 'UNAVAILABLE') AS impact_data_status
FROM updates WHERE duration_ms IS NOT NULL GROUP BY server, database_name, schema_name, object_name
QUALIFY cost_rank <= 20
