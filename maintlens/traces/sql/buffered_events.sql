-- The distinct events of well-formed polls, with the polls that saw each.
WITH seen AS (
    SELECT buffer_id, server, polled_at, unnest(regexp_extract_all(target_data, '(?s)<event\b.*?</event>')) AS event
    FROM trace_buffers WHERE ends_with(target_data, '</RingBufferTarget>')
), parsed AS (
    SELECT *, [
        nullif(trim(regexp_extract(event, 'name="' || opening || '([^<]*)', 1), E' \t\r\n'), '')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
        FOR opening IN ['duration"><value>', 'cpu_time"><value>', 'logical_reads"><value>', 'severity"><value>',
                        'error_number"><value>', 'session_id"><value>', 'database_name"><value>', 'sql_text"><value>',
                        'context_info"><value>', 'wait_type"><value>[^<]*</value><text>',
                        'sort_warning_type"><value>[^<]*</value><text>']
    ] AS v
    FROM seen
)
SELECT server, nullif(regexp_extract(event, '^<event[^>]* name="([^"]*)"', 1), '') AS event_name,
       try_cast(regexp_extract(event, 'timestamp="([^"Z]*)', 1) AS TIMESTAMP) AS event_time,
       try_cast(v[1] AS BIGINT) AS duration, try_cast(v[2] AS BIGINT) AS cpu_time,
       try_cast(v[3] AS BIGINT) AS logical_reads, try_cast(v[4] AS BIGINT) AS severity,
       try_cast(v[5] AS BIGINT) AS error_number, try_cast(v[6] AS BIGINT) AS session_id, v[7] AS database_name,
       v[8] AS sql_text, v[9] AS context_info, v[10] AS wait_type, v[11] AS sort_warning_type,
       count(DISTINCT buffer_id) AS polls, min(polled_at) AS first_polled_at
FROM parsed GROUP BY ALL
