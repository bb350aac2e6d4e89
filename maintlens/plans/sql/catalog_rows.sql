-- The catalog with folded names.
SELECT * REPLACE (lower(database_name) AS database_name, lower(schema_name) AS schema_name,
                  lower(object_name) AS object_name, lower(statistics_name) AS statistics_name),
       lower(schema_name || '.' || object_name) AS table_text,
       CASE WHEN stat_filter IS NOT NULL THEN unfiltered_rows / nullif(row_count, 0) END AS drift
FROM stat_catalog
