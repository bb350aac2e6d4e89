WITH overall AS (
    SELECT call_id, cell FROM answer_rows WHERE set_name = 'Dashboard'
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY (lower(cell['category']) = 'overall') IS TRUE DESC,
        row_num) = 1
), counted AS (
    SELECT a.sweep_id, a.server, try_cast(cell['score'] AS INT) AS score, concat(cell['grade']) AS grade,
           concat(cell['headline']) AS headline, count(*) FILTER (lower(severity) = 'critical') AS critical,
           count(*) FILTER (lower(severity) = 'warning') AS warning
    FROM answers a LEFT JOIN overall USING (call_id) LEFT JOIN server_findings USING (call_id) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY coalesce(score, 999), critical DESC, server) AS position
FROM counted
