WITH baseline AS (
    SELECT *, try_cast(field['ModificationCounter'] AS BIGINT) AS logged_counter
    FROM updates WHERE succeeded AND logged_counter IS NOT NULL
    QUALIFY update_number = max(update_number) OVER (
        PARTITION BY server, database_name, schema_name, object_name, statistics_name
    )
)
SELECT stat_id, log_id AS baseline_log_id, logged_counter,
       if(modification_counter - logged_counter >= 0, modification_counter - logged_counter, modification_counter)
           AS effective_counter,
       CASE WHEN coalesce(start_time, last_updated) < '2025-04-01' THEN effective_counter / (
           (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(coalesce(start_time, last_updated))) / 3600000000
       ) END AS modifications_per_hour
FROM catalog_rows LEFT JOIN baseline USING (server, database_name, schema_name, object_name, statistics_name)
