WITH latest AS (
    SELECT server, arg_max(cpu_ms, update_number) AS cpu
    FROM updates WHERE scored GROUP BY server, database_name, schema_name, object_name, statistics_name
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY server ORDER BY cpu DESC) AS place FROM latest
)
SELECT server, count(*) AS statistics, sum(cpu)::BIGINT AS total_cpu_ms,
       100 * sum(cpu) FILTER (place <= 10) / sum(cpu) AS top10_pct, min(place) FILTER (enough) AS statistics_for_80_pct
FROM (
    SELECT *, 10 * sum(cpu) OVER (PARTITION BY server ORDER BY place) >= 8 * sum(cpu) OVER (PARTITION BY server)
        AS enough
    FROM ranked
)
GROUP BY server
