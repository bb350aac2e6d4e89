SELECT server, feature, count(*) AS runs_checked
FROM (
    SELECT *, unnest(['QueryStore', 'MopUpPass', 'StatsInParallel', 'CriticalTables', 'FirstTimeFullScanCapRows',
                      'AbortOnIntegrityError']) AS feature,
           unnest([setting['QueryStore'] <> 'OFF', setting['MopUpPass'] = 'Y', is_parallel,
                   regexp_matches(setting['CriticalTables'], '[^,\s]'),
                   try_cast(setting['FirstTimeFullScanCapRows'] AS BIGINT) IS NOT NULL,
                   try_cast(setting['AbortOnIntegrityError'] AS BIGINT) = 0]) AS used
    FROM runs WHERE version_key >= [2, 15]
)
GROUP BY server, feature
HAVING count(*) FILTER (used) = 0
   AND (feature <> 'AbortOnIntegrityError'
        OR bool_or(stop_reason = 'IO_CORRUPTION' OR list_contains(warning_codes, 'IO_CORRUPTION')))
