SELECT server, coalesce(string_agg(map_key::TEXT, ', ' ORDER BY map_key), '-1') AS wait_keys,
       coalesce(string_agg(wait_type, ', ' ORDER BY place) FILTER (map_key IS NULL), '') AS missing,
       (count(*) FILTER (map_key IS NULL))::INT AS missing_count
FROM (
    SELECT *, unnest(range(8)) AS place,
           unnest(['LCK_M_SCH_S', 'LCK_M_SCH_M', 'LCK_M_U', 'LCK_M_X', 'PAGEIOLATCH_SH', 'PAGEIOLATCH_EX', 'CXPACKET',
                   'NETWORK_IO']) AS wait_type
    FROM fleet_servers
) s
LEFT JOIN wait_type_map m ON m.engine_version = s.engine_version AND map_name = 'wait_types' AND map_value = wait_type
GROUP BY server
