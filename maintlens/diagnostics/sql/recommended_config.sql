-- Leaves out the call text.
WITH eligible AS (
    SELECT *, count(time_limit) OVER (PARTITION BY server, time_limit) AS uses
    FROM runs WHERE NOT is_killed AND version_key >= [2, 15]
), baseline AS (
    SELECT *, first(time_limit) OVER (PARTITION BY server ORDER BY uses DESC, time_limit) AS usual_limit,
           try_cast(setting['ModificationThreshold'] AS BIGINT) AS threshold,
           coalesce((SELECT list(category) FROM diagnostic_findings f WHERE f.server = e.server), []) AS found
    FROM eligible e QUALIFY run_number = max(run_number) OVER (PARTITION BY server)
), judged AS (
    SELECT *, list_has_any(found, ['TIME_LIMIT_EXHAUSTION', 'STALE_BACKLOG']) AS needs_workers,
           list_contains(found, 'SILENT_NOOP_RUN') AND NOT is_parallel AS vetoed,
           list_contains(found, 'QS_NOT_EFFECTIVE') AS ineffective,
           list_contains(found, 'PRIORITY_PASS_EMPTY') AS starved
    FROM baseline
)
SELECT server, run_label, usual_limit AS time_limit, if(ineffective, 'MODIFICATION_COUNTER', sort_order) AS sort_order,
       if(ineffective, 'OFF', setting['QueryStore']) AS query_store,
       if(starved AND version_key >= [3, 7], floor(coalesce(threshold, 5000) / 2)::BIGINT, threshold)
           AS modification_threshold,
       if(needs_workers AND NOT vetoed, 'Y', setting['StatsInParallel']) AS stats_in_parallel,
       needs_workers AND vetoed AS conflict, starved AND version_key < [3, 7] AS upgrade_first
FROM judged
