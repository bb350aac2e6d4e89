WITH latest AS (
    SELECT server, field['RunLabel'] AS run_label,
           coalesce(try_cast(field['Truncated'] AS BIGINT) = 1, false) AS truncated,
           regexp_extract_all(lower(extended_info).replace('&amp;', '&'), '<stat\b[^>]*>') AS tags
    FROM log_rows WHERE command_type = 'RUN_REMAINING' AND run_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server, run_label ORDER BY log_id DESC) = 1
)
SELECT server, run_label, regexp_extract(tag, ' db="([^"]*)"', 1) AS database_name,
       regexp_extract(tag, ' schema="([^"]*)"', 1) AS schema_name,
       regexp_extract(tag, ' object="([^"]*)"', 1) AS object_name,
       regexp_extract(tag, ' name="([^"]*)"', 1) AS statistics_name, min(place) AS depth, truncated
FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM latest)
WHERE len(regexp_extract_all(tag, ' (db|schema|object|name)="')) = 4
GROUP BY ALL
