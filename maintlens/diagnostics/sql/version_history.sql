SELECT server, version, count(*) AS runs, min(start_time) AS first_seen, max(start_time) AS last_seen,
       max(run_number) = max(max(run_number)) OVER (PARTITION BY server) AS is_current,
       dense_rank() OVER (ORDER BY version_key DESC) AS fleet_rank,
       version_key >= [2, 15] AS logs_all_parameters, version_key >= [3, 8, 5] AS measures_idle
FROM runs WHERE version IS NOT NULL GROUP BY server, version, version_key
