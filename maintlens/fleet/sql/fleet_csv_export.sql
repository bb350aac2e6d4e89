WITH exported AS (
    SELECT * FROM answer_rows WHERE set_name NOT IN ('Recommendations', 'ObfuscationMap')
), header AS (
    SELECT set_name, lower(name) AS key, first(name ORDER BY server, sweep_id, place) AS spelling,
           2 + row_number() OVER (PARTITION BY set_name ORDER BY min((server, sweep_id, place))) AS position
    FROM (SELECT *, unnest(column_names) AS name, generate_subscripts(column_names, 1) AS place FROM exported)
    GROUP BY set_name, lower(name)
), written AS (
    SELECT set_name, 1 AS position, 'Server' AS column_name, server AS value FROM exported
    UNION ALL SELECT set_name, 2, 'SweepId', sweep_id::TEXT FROM exported
    UNION ALL SELECT set_name, position, if(key = 'server', 'Server_RS', spelling), cell[key]
              FROM exported JOIN header USING (set_name)
)
SELECT set_name, position::INT AS position, column_name, count(*) AS row_count,
       count(*) FILTER (value <> '') AS filled_cells, coalesce(sum(length(value)), 0)::BIGINT AS characters
FROM written GROUP BY ALL
