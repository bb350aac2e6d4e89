-- One row per run: its first START with its preferred END.
SELECT *, NOT is_killed AND duration_ms IS NOT NULL AS is_timed,
       NOT coalesce(stop_reason = 'AG_SECONDARY' AND stats_found = 0, false) AS is_gradable,
       row_number() OVER (PARTITION BY server ORDER BY start_time, start_log_id) AS run_number
FROM (
    SELECT s.server, s.field['RunLabel'] AS run_label, s.log_id AS start_log_id, e.log_id AS end_log_id,
           s.start_time, e.end_time, s.field AS setting, e.field AS summary,
           s.field['Version'] AS version, s.field['SortOrder'] AS sort_order,
           CASE WHEN regexp_full_match(s.field['Version'], '\d+(\.\d+)*')
                THEN list_resize(string_split(s.field['Version'], '.')::BIGINT[], 12, 0) ELSE [-1] END AS version_key,
           try_cast(s.field['TimeLimit'] AS BIGINT) AS time_limit,
           coalesce(s.field['StatsInParallel'] = 'Y', false) AS is_parallel,
           e.field['StopReason'] AS stop_reason,
           try_cast(e.field['StatsFound'] AS BIGINT) AS stats_found,
           try_cast(e.field['StatsProcessed'] AS BIGINT) AS stats_processed,
           try_cast(e.field['StatsRemaining'] AS BIGINT) AS stats_remaining,
           [trim(code, E' \t\r\n') FOR code IN string_split(e.field['WarningsCodes'], '|')] AS warning_codes,
           e.log_id IS NULL OR coalesce(e.field['StopReason'] = 'KILLED', false) AS is_killed,
           CASE WHEN epoch_us(e.end_time) - epoch_us(s.start_time) BETWEEN 0 AND 2147483647999
                THEN (epoch_us(e.end_time) - epoch_us(s.start_time)) // 1000 END AS duration_ms
    FROM (SELECT * FROM log_rows WHERE command_type = 'RUN_START' AND field['RunLabel'] IS NOT NULL) s
    LEFT JOIN (SELECT * FROM log_rows WHERE command_type = 'RUN_END') e
           ON e.server = s.server AND e.field['RunLabel'] = s.field['RunLabel']
    QUALIFY row_number() OVER (PARTITION BY s.server, run_label ORDER BY s.log_id, is_killed, e.log_id DESC) = 1
)
