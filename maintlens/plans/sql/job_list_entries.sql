-- The lower-cased entries of every job's lists.
SELECT * FROM (
    SELECT job_id, list_name, lower(trim(unnest(string_split(text, ',')), E' \t\r\n')) AS entry
    FROM (
        UNPIVOT maintenance_jobs
        ON database_list, table_list, statistics_list, exclude_tables, exclude_statistics, critical_tables
        INTO NAME list_name VALUE text
    )
)
WHERE entry <> ''
