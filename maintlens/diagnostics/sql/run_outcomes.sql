SELECT server, run_label,
       CASE WHEN f > 0 OR (stats_found > 0 AND p = 0) THEN 'ERROR' WHEN r > 0 THEN 'WARNING'
           ELSE 'SUCCESS' END AS status,
       CASE WHEN f > 0 THEN format('Failed: {} stat(s), {} remaining ({})', f, coalesce(r::TEXT, '?'), s)
            WHEN stats_found > 0 AND p = 0 THEN format('No stat(s) processed ({})', s)
            WHEN r > 0 THEN format('Incomplete: {} stat(s) remaining ({})', r, s)
            ELSE format('All {} stat(s) updated successfully', coalesce(p::TEXT, '?')) END AS message
FROM (
    SELECT *, try_cast(summary['StatsFailed'] AS BIGINT) AS f, stats_remaining AS r, stats_processed AS p,
           coalesce(stop_reason, '?') AS s
    FROM runs WHERE NOT is_killed
)
