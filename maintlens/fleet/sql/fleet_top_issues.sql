WITH issue AS (
    SELECT sweep_id, upper(severity) AS severity, lower(category) AS category, lower(finding) AS finding,
           count(*) AS finding_count, count(DISTINCT server) AS servers
    FROM fleet_findings GROUP BY ALL
)
SELECT sweep_id, row_number() OVER (PARTITION BY sweep_id ORDER BY finding_count DESC, category, finding) AS issue_rank,
       severity, category, finding, finding_count, servers, critical AS critical_total, warning AS warning_total,
       info AS info_total
FROM issue JOIN fleet_sweep_summary USING (sweep_id)
WHERE severity = if(critical > 0, 'CRITICAL', 'WARNING') QUALIFY issue_rank <= 3
