-- The log with folded names, believable durations, and each well-formed document's first fields as a map.
SELECT log_id, server, command_type, command, start_time, end_time, error_number, error_message, extended_info,
       lower(database_name) AS database_name, lower(schema_name) AS schema_name,
       lower(object_name) AS object_name, lower(statistics_name) AS statistics_name,
       CASE WHEN end_time >= start_time AND span_ms <= 2147483647 THEN span_ms END AS duration_ms,
       well_formed,
       CASE WHEN well_formed AND root = expected_root THEN map_from_entries([
           (name, nullif(trim(texts[list_position(names, name)], E' \t\r\n'), '')) FOR name IN list_distinct(names)
       ]) END AS field
FROM (
    SELECT *, (epoch_us(end_time) - epoch_us(start_time)) // 1000 AS span_ms,
           regexp_extract(extended_info, '^<(\w+)', 1) AS root,
           ends_with(extended_info, '</' || root || '>') AS well_formed,
           CASE command_type WHEN 'RUN_START' THEN 'Parameters' WHEN 'RUN_END' THEN 'Summary'
                WHEN 'RUN_DENIED' THEN 'Denied' WHEN 'RUN_REMAINING' THEN 'Remaining'
                ELSE 'ExtendedInfo' END AS expected_root,
           regexp_extract_all(extended_info, '<(\w+)[^>]*>([^<]*)', 1) AS names,
           [text.replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
            FOR text IN regexp_extract_all(extended_info, '<(\w+)[^>]*>([^<]*)', 2)] AS texts
    FROM command_log
)
