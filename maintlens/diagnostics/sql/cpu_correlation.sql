WITH ends AS (
    SELECT server, database_name, schema_name, object_name, statistics_name, count(DISTINCT run_label) AS runs,
           arg_min(measures, update_number) AS a, arg_max(measures, update_number) AS b
    FROM (
        SELECT *, [cpu_ms, cpu_ms / nullif(try_cast(field['QSExecutions'] AS BIGINT), 0),
                   try_cast(field['QSMemoryGrantKB'] AS BIGINT), try_cast(field['QSTempdbPages'] AS BIGINT)] AS measures
        FROM updates WHERE scored AND succeeded AND has_run
    )
    GROUP BY ALL HAVING count(DISTINCT run_label) >= 2
)
SELECT * EXCLUDE (a, b, change), a[1]::BIGINT AS first_cpu_ms, b[1]::BIGINT AS last_cpu_ms, change[1] AS cpu_change_pct,
       change[2] AS per_execution_change_pct, change[3] AS grant_change_pct, change[4] AS tempdb_change_pct,
       CASE WHEN change[1] < -5 THEN 'IMPROVING' WHEN change[1] > 5 THEN 'DEGRADING'
            WHEN change[1] IS NOT NULL THEN 'STABLE' END AS cpu_trend
FROM (
    SELECT *, [CASE WHEN a[i] >= [100, 0.1, 1024, 128][i] AND b[i] IS NOT NULL
                    THEN least(100 * (b[i] - a[i]) / a[i], 1000) END FOR i IN [1, 2, 3, 4]] AS change
    FROM ends
)
