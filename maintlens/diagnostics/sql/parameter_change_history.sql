SELECT *, count(*) OVER (PARTITION BY server) AS server_changes
FROM (
    SELECT server, run_label, parameter, start_time AS changed_at, lag(run_label) OVER history AS previous_run,
           lag(setting[parameter]) OVER history AS old_value, setting[parameter] AS new_value
    FROM (
        SELECT *, unnest(['Databases', 'Preset', 'SortOrder', 'QueryStore', 'MopUpPass', 'StatsInParallel',
                          'CriticalTables', 'TimeLimit', 'ModificationThreshold', 'TieredThresholds',
                          'StatisticsSample',
                          'LockTimeout', 'FirstTimeFullScanCapRows', 'AbortOnIntegrityError']) AS parameter
        FROM runs WHERE version_key >= [2, 15]
    )
    WINDOW history AS (PARTITION BY server, parameter ORDER BY run_number)
)
WHERE previous_run IS NOT NULL AND old_value IS DISTINCT FROM new_value
