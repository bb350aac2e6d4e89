-- Leaves out the advice.
SELECT server, rule, count(*) FILTER (broken) AS runs, count(*) AS runs_checked,
       max(start_time) FILTER (broken) AS last_seen, coalesce(last(broken ORDER BY run_number), false) AS in_latest_run
FROM (
    SELECT *, coalesce(setting['QueryStore'], 'OFF') <> 'OFF' AS has_metric,
           unnest(['FLAT_THRESHOLD', 'HIGH_THRESHOLD', 'NO_TIME_LIMIT', 'SHORT_TIME_LIMIT',
               'WORKLOAD_ORDER_WITHOUT_METRIC',
                   'METRIC_WITHOUT_WORKLOAD_ORDER', 'UNCAPPED_FULL_SCAN', 'ENDLESS_LOCK_WAIT']) AS rule,
           unnest([setting['TieredThresholds'] = '0', try_cast(setting['ModificationThreshold'] AS BIGINT) >= 100000,
                   time_limit IS NULL, stop_reason = 'TIME_LIMIT' AND time_limit <= 1800,
                   sort_order = 'QUERY_STORE' AND NOT has_metric,
                   has_metric AND sort_order IS DISTINCT FROM 'QUERY_STORE',
                   setting['StatisticsSample'] = '100' AND setting['FirstTimeFullScanCapRows'] IS NULL,
                   setting['LockTimeout'] = '-1']) AS broken
    FROM runs WHERE version_key >= [2, 15]
)
GROUP BY server, rule HAVING bool_or(broken)
