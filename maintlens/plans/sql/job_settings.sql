WITH given AS (
    SELECT job_id, start_at, stop_by_time, time_limit, sample_percent, long_running_minutes,
           nullif(upper(trim(COLUMNS(['preset', 'sort_order', 'query_store', 'mop_up_pass']), E' \t\r\n')), '')
    FROM maintenance_jobs
), resolved AS (
    SELECT job_id, p.preset, coalesce(g.sort_order, p.sort_order) AS sort_order,
           coalesce(g.query_store, p.query_store) AS query_store, coalesce(g.mop_up_pass, p.mop_up_pass) AS mop_up_pass,
           coalesce(g.sample_percent, p.sample_percent) AS sample_percent,
           coalesce(g.long_running_minutes, p.long_running_minutes) AS long_running_minutes,
           epoch_us(start_at::DATE + try_cast(stop_by_time AS TIME)) - epoch_us(start_at) AS gap_us,
           coalesce(if(gap_us > 0, gap_us, gap_us + 86400000000) // 1000000, g.time_limit, p.time_limit)
               AS budget_seconds,
           p.preset IS NOT NULL AND coalesce(regexp_full_match(stop_by_time, '([01]\d|2[0-3]):[0-5]\d'), true)
           AND coalesce(g.sort_order IN ('MODIFICATION_COUNTER', 'QUERY_STORE', 'ROWS', 'PAGE_COUNT', 'DAYS_STALE',
                                         'FILTERED_DRIFT', 'AUTO_CREATED', 'MODIFICATION_VELOCITY', 'RANDOM'), true)
           AND coalesce(g.query_store IN ('OFF', 'CPU', 'DURATION', 'READS', 'PHYSICAL_READS', 'EXECUTIONS',
               'MEMORY_GRANT',
                                          'TEMPDB_SPILLS', 'WAITS', 'WAIT_CPU', 'AVG_CPU', 'AVG_MEMORY'), true) AS valid
    FROM given g
    LEFT JOIN (
        VALUES ('DEFAULT', 18000, 'MODIFICATION_COUNTER', 'OFF', 'N', NULL, NULL),
               ('NIGHTLY', 3600, 'QUERY_STORE', 'CPU', 'Y', NULL, 10),
               ('WEEKLY_FULL', 14400, 'QUERY_STORE', 'CPU', 'Y', 100, 30),
               ('OLTP_LIGHT', 1800, 'MODIFICATION_COUNTER', 'OFF', 'N', NULL, NULL),
               ('WAREHOUSE', NULL, 'ROWS', 'OFF', 'N', 100, NULL)
    ) p (preset, time_limit, sort_order, query_store, mop_up_pass, sample_percent, long_running_minutes)
      ON p.preset = coalesce(g.preset, 'DEFAULT')
)
SELECT j.job_id, v.job_id IS NOT NULL AS valid, v.preset, v.budget_seconds, v.sort_order, v.query_store, v.mop_up_pass,
       v.sample_percent, v.long_running_minutes
FROM maintenance_jobs j LEFT JOIN resolved v ON v.job_id = j.job_id AND v.valid
