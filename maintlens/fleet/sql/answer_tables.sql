-- Every table of every answer, with its set and whether it is the answer's last of that set.
SELECT *, set_name IS NOT NULL AND table_num = max(table_num) OVER (PARTITION BY call_id, set_name) AS used
FROM (
    SELECT *,
           CASE WHEN names @> ['grade', 'score', 'headline'] THEN 'Dashboard'
                WHEN names @> ['finding', 'recommendation', 'severity'] THEN 'Recommendations'
                WHEN names @> ['totalruns'] THEN 'RunHealth'
                WHEN names @> ['runlabel', 'stopreason', 'iskilled'] THEN 'RunDetail'
                WHEN names @> ['totaldurationsec'] THEN 'TopTables'
                WHEN names @> ['failcount'] THEN 'FailingStats'
                WHEN names @> ['avgdurationsec'] THEN 'LongRunning'
                WHEN names @> ['tieredthresholds'] THEN 'ParamHistory'
                WHEN names @> ['originalname', 'obfuscatedname'] THEN 'ObfuscationMap'
                WHEN names @> ['weeklabel', 'trenddirection'] THEN 'EfficacyTrend'
                WHEN names @> ['deltavsprior'] THEN 'EfficacyDetail'
                WHEN names @> ['processingposition', 'workloadrank'] THEN 'HighCpuPositions'
                WHEN names @> ['cputrend', 'cpuchangepct'] THEN 'QSCorrelation' END AS set_name
    FROM (
        SELECT call_id, sweep_id, server, table_num, t.column_names, t.cells, coalesce(len(t.cells), 0) AS row_count,
               [lower(name) FOR name IN t.column_names] AS names
        FROM (SELECT *, unnest(result_tables) AS t,
            generate_subscripts(result_tables, 1)::INT AS table_num FROM answers)
    )
)
