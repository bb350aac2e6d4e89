WITH named AS (
    SELECT server, start_time, unnest(['SERVER', 'DATABASE', 'SCHEMA', 'TABLE', 'STATISTIC']) AS object_type,
           unnest([lower(server), database_name, schema_name, object_name, statistics_name]) AS name
    FROM log_rows
    UNION ALL
    SELECT server, start_time, 'PATTERN',
           nullif(lower(trim(unnest(string_split(field['CriticalTables'], ',')), E' \t\r\n')), '')
    FROM log_rows WHERE command_type = 'RUN_START'
), entry AS (
    SELECT server, object_type, name AS original_name,
           CASE object_type WHEN 'SERVER' THEN 'SRV_' WHEN 'DATABASE' THEN 'DB_' WHEN 'SCHEMA' THEN 'SCH_'
                WHEN 'TABLE' THEN 'TBL_' WHEN 'PATTERN' THEN 'PAT_'
                ELSE concat([kept FOR kept IN ['IX_', 'PK_', '_WA_Sys_'] IF starts_with(name, lower(kept))][1],
                    'STAT_') END
           || upper(if(object_type = 'SERVER', sha256('quarry-7|' || upper(name)), md5('quarry-7|' || name))[:8])
               AS token,
           if(min(start_time) < '2025-03-18', 1, 2) AS load_num
    FROM named WHERE name IS NOT NULL GROUP BY server, object_type, name
)
SELECT *, count(DISTINCT original_name) OVER (PARTITION BY token) > 1 AS collides FROM entry
