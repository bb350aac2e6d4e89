SELECT server,
       row_number() OVER (PARTITION BY server ORDER BY timeouts DESC, database_name, schema_name, object_name)
           AS contention_rank,
       * EXCLUDE (server), 100 * timeouts / attempts AS timeout_pct,
       (sum(timeouts) OVER (PARTITION BY server))::BIGINT AS server_timeouts
FROM (
    SELECT server, database_name, schema_name, object_name, count(*) FILTER (error_number = 1222) AS timeouts,
           count(DISTINCT run_label) FILTER (error_number = 1222) AS runs_hit, count(*) AS attempts
    FROM updates JOIN runs USING (server, run_label) WHERE try_cast(setting['LockTimeout'] AS BIGINT) >= 0 GROUP BY ALL
)
WHERE timeouts > 0
