SELECT server, database_name, schema_name, object_name, statistics_name, count(*) AS samples,
       max(duration_ms) AS estimate_ms, arg_max(duration_ms, update_number) AS last_ms
FROM (
    SELECT * FROM updates WHERE succeeded AND duration_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY server, database_name, schema_name, object_name, statistics_name ORDER BY update_number DESC
    ) <= 10
)
GROUP BY ALL
