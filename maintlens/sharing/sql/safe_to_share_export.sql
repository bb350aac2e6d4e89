WITH named AS (
    SELECT *, lower(cell[column_name]) AS name, upper(md5('quarry-7|' || name)[:8]) AS digits,
           [trim(entry, E' \t\r\n') FOR entry IN string_split(lower(cell[column_name]), ',')] AS entries
    FROM (SELECT *, unnest(map_keys(cell)) AS column_name FROM answer_rows WHERE set_name <> 'ObfuscationMap')
    WHERE column_name IN ('server', 'databasename', 'schemaname', 'tablename', 'statisticsname', 'criticaltables')
)
SELECT call_id, set_name, row_num, column_name, sweep_id,
       'SRV_' || upper(sha256('quarry-7|' || upper(server))[:8]) AS server_token,
       CASE column_name
            WHEN 'server' THEN 'SRV_' || upper(sha256('quarry-7|' || upper(name))[:8])
            WHEN 'databasename' THEN 'DB_' || digits WHEN 'schemaname' THEN 'SCH_' || digits
            WHEN 'tablename' THEN 'TBL_' || digits
            WHEN 'statisticsname'
                 THEN concat([kept FOR kept IN ['IX_', 'PK_', '_WA_Sys_'] IF starts_with(name, lower(kept))][1],
                     'STAT_')
                      || digits
            ELSE nullif(array_to_string(['PAT_' || upper(md5('quarry-7|' || e)[:8]) FOR e IN entries IF e <> ''], ','),
                '')
       END AS safe_value
FROM named
