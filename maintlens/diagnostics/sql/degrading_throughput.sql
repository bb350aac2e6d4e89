SELECT * EXCLUDE (any_parallel), recent_sec_per_stat / nullif(prior_sec_per_stat, 0) AS ratio,
       CASE WHEN ratio > 1.5 THEN if(recent_runs < 5 OR prior_runs < 5, 'WARNING', 'CRITICAL') END AS severity,
       severity IS NOT NULL AND NOT any_parallel AS advise_parallel
FROM (
    SELECT server, count(*) FILTER (recent) AS recent_runs, count(*) FILTER (NOT recent) AS prior_runs,
           sum(duration_ms) FILTER (recent) / 1000 / sum(stats_processed) FILTER (recent) AS recent_sec_per_stat,
           sum(duration_ms) FILTER (NOT recent) / 1000 / sum(stats_processed) FILTER (NOT recent) AS prior_sec_per_stat,
           bool_or(is_parallel) FILTER (recent) AS any_parallel
    FROM (SELECT *, start_time >= '2025-03-25' AS recent FROM runs)
    WHERE is_timed AND stats_processed > 0 AND start_time >= '2025-03-18' AND start_time < '2025-04-01'
    GROUP BY server HAVING recent_runs > 0 AND prior_runs > 0
)
