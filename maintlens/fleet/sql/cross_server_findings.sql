WITH latest AS (
    SELECT sweep_id, server, lower(cell['version']) AS version, try_cast(cell['timelimit'] AS BIGINT) AS seconds
    FROM answer_rows WHERE set_name = 'RunDetail' AND row_num = 1
)
SELECT sweep_id, 'VERSION_SKEW' AS category, 'WARNING' AS severity, count(*) AS servers,
       count(DISTINCT version) AS distinct_values,
       format('Version varies across {} servers ({} distinct versions)', servers, distinct_values) AS finding,
       string_agg(server || ': ' || version, ', ' ORDER BY server) AS evidence
FROM latest WHERE version <> '' GROUP BY sweep_id HAVING count(DISTINCT version) > 1
UNION ALL
SELECT sweep_id, 'PARAM_INCONSISTENCY', 'INFO', count(*), count(DISTINCT seconds),
       format('TimeLimit varies across servers ({} seconds)', array_to_string(list_sort(list(DISTINCT seconds)), ', ')),
       string_agg(server || ': ' || seconds || 's', ', ' ORDER BY server)
FROM latest WHERE seconds IS NOT NULL GROUP BY sweep_id HAVING count(DISTINCT seconds) > 1
