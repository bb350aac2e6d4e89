SELECT server, command_type,
       CASE WHEN command_type NOT IN ('UPDATE_STATISTICS', 'RUN_START', 'RUN_END', 'RUN_DENIED', 'RUN_REMAINING')
                 THEN 'FOREIGN'
            WHEN start_time < '2025-03-02' OR start_time >= '2025-04-01' THEN 'OUTSIDE_WINDOW'
            WHEN command_type = 'UPDATE_STATISTICS' AND regexp_matches(error_message, '^(SKIPPED:|TOCTOU_SKIP)')
                 THEN 'SKIP_MARKER'
            WHEN NOT well_formed THEN 'BAD_XML'
            WHEN command_type IN ('RUN_START', 'RUN_END', 'RUN_REMAINING') AND field['RunLabel'] IS NULL THEN 'NO_LABEL'
            ELSE 'LOADED' END AS disposition,
       count(*) AS row_count, min(start_time) AS first_start, max(start_time) AS last_start
FROM log_rows GROUP BY ALL
