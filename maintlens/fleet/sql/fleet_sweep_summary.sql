SELECT s.*, servers_analyzed - completed AS failed, count(*) FILTER (lower(severity) = 'critical') AS critical,
       count(*) FILTER (lower(severity) = 'warning') AS warning, count(*) FILTER (lower(severity) = 'info') AS info
FROM (
    SELECT sweep_id, count(DISTINCT server) AS servers_analyzed,
           count(DISTINCT server) FILTER (error_text IS NULL) AS completed
    FROM named_calls WHERE server IS NOT NULL GROUP BY sweep_id
) s
LEFT JOIN fleet_findings USING (sweep_id) GROUP BY ALL
