-- Leaves out the random order.
SELECT stat_id, server,
       row_number() OVER (PARTITION BY server ORDER BY modification_counter DESC, stat_id) AS by_counter,
       row_number() OVER (PARTITION BY server ORDER BY table_rows DESC, stat_id) AS by_rows,
       row_number() OVER (PARTITION BY server ORDER BY page_count DESC, stat_id) AS by_pages,
       row_number() OVER (PARTITION BY server ORDER BY last_updated NULLS FIRST, stat_id) AS by_staleness,
       row_number() OVER (PARTITION BY server ORDER BY drift DESC, stat_id) AS by_drift,
       row_number() OVER (PARTITION BY server ORDER BY auto_created, stat_id) AS by_origin,
       row_number() OVER (PARTITION BY server ORDER BY modifications_per_hour DESC, stat_id) AS by_velocity
FROM catalog_rows JOIN effective_counters USING (stat_id)
