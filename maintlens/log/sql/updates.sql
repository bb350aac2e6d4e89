-- One row per update, with its fields and its standing within its run.
SELECT u.*, r.run_label IS NOT NULL AS has_run,
       CASE WHEN has_run AND position > 0 THEN ceil(4 * position / max(position) OVER run)::INT END AS quartile,
       CASE WHEN from_mop_up IS NOT NULL AND r.version_key >= [3, 8, 5] THEN from_mop_up = 1
            ELSE coalesce(field['QualifyReason'] = 'MOP_UP', false) END AS is_mop_up,
       has_run AND scored AND row_number() OVER (run ORDER BY cpu_ms DESC, log_id) <= 10 AS is_high_cpu
FROM (
    SELECT *, field['RunLabel'] AS run_label,
           coalesce(error_number <> 0, false) AS failed, NOT failed AND end_time IS NOT NULL AS succeeded,
           try_cast(field['ProcessingPosition'] AS BIGINT) AS position,
           try_cast(field['FromMopUp'] AS BIGINT) AS from_mop_up,
           try_cast(field['SamplePercent'] AS BIGINT) AS sample_percent,
           try_cast(field['QSTotalCpuMs'] AS BIGINT) AS cpu_ms, coalesce(cpu_ms > 0, false) AS scored,
           row_number() OVER (ORDER BY start_time, log_id) AS update_number
    FROM log_rows
    WHERE command_type = 'UPDATE_STATISTICS' AND NOT regexp_matches(coalesce(error_message, ''),
        '^(SKIPPED:|TOCTOU_SKIP)')
) u
LEFT JOIN runs r ON r.server = u.server AND r.run_label = u.run_label
WINDOW run AS (PARTITION BY u.server, u.run_label)
