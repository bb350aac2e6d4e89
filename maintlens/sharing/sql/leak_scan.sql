WITH scanned AS (
    SELECT call_id, server, 'error_text' AS source, error_text AS text FROM named_calls
    UNION ALL
    SELECT call_id, server, unnest(['Finding', 'Evidence', 'Recommendation', 'ExampleCall']),
           unnest([finding, evidence, recommendation, example_call])
    FROM server_findings
), secret AS (
    SELECT server, server AS leaked_name FROM named_calls
    UNION SELECT server, unnest([database_name, schema_name, object_name, statistics_name]) FROM catalog_rows
)
SELECT call_id, source, leaked_name, server, count(*) AS texts
FROM scanned JOIN secret USING (server) WHERE leaked_name <> '' AND contains(lower(text), leaked_name) GROUP BY ALL
