WITH configured AS (
    SELECT DISTINCT server, run_label,
           lower(trim(unnest(string_split(setting['CriticalTables'], ',')), E' \t\r\n')) AS pattern
    FROM runs
)
SELECT c.server, pattern, count(DISTINCT c.run_label) AS runs, count(log_id) AS matched_updates,
       count(DISTINCT [database_name, schema_name, object_name, statistics_name]) FILTER (log_id IS NOT NULL)
           AS matched_statistics,
       count(DISTINCT u.run_label) AS covered_runs, avg(position) AS avg_position, count(log_id) = 0 AS no_match
FROM configured c
LEFT JOIN updates u ON u.server = c.server AND u.run_label = c.run_label
    AND schema_name || '.' || object_name LIKE pattern
WHERE pattern <> '' GROUP BY ALL
