SELECT plan_id, server, database_name, schema_name, object_name, count(*) AS updates,
       max(start_time) AS last_updated_at,
       last(run_label ORDER BY update_number) AS last_run_label
FROM plan_references JOIN updates USING (server, database_name, schema_name, object_name)
WHERE is_forced AND succeeded GROUP BY ALL
