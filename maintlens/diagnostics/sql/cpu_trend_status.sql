SELECT *, CASE WHEN cpu_runs = 0 THEN 'UNAVAILABLE' WHEN tracked_stats = 0 THEN 'INSUFFICIENT_HISTORY'
               ELSE 'AVAILABLE' END AS data_status,
       CASE WHEN data_status <> 'AVAILABLE' THEN '[NO DATA]'
            WHEN improving > tracked_stats / 2 THEN 'IMPROVING' WHEN degrading > tracked_stats / 2 THEN 'DEGRADING'
            WHEN median_change_pct < -5 THEN 'IMPROVING' WHEN median_change_pct > 5 THEN 'DEGRADING'
            ELSE 'STABLE' END AS trend
FROM (
    SELECT s.server,
           (SELECT count(DISTINCT run_label) FROM updates u
            WHERE u.server = s.server AND scored AND succeeded AND has_run) AS cpu_runs,
           count(cpu_change_pct) AS tracked_stats, count(*) FILTER (cpu_trend = 'IMPROVING') AS improving,
           count(*) FILTER (cpu_trend = 'DEGRADING') AS degrading, median(cpu_change_pct) AS median_change_pct
    FROM fleet_servers s LEFT JOIN cpu_correlation c ON c.server = s.server GROUP BY s.server
)
