SELECT server,
       row_number() OVER (
           PARTITION BY server ORDER BY count(*) DESC, database_name, schema_name, object_name, statistics_name
       ) AS fail_rank,
       database_name, schema_name, object_name, statistics_name, count(*) AS fail_count,
       count(DISTINCT error_number) AS distinct_errors, max(start_time) AS last_failed_at,
       last(error_number ORDER BY update_number) AS last_error_number,
       last(error_message ORDER BY update_number) AS last_error_message, count(*) >= 3 AS repeated
FROM updates WHERE failed GROUP BY server, database_name, schema_name, object_name, statistics_name
QUALIFY fail_rank <= 20
