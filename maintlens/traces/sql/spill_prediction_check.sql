SELECT server, database_name, schema_name, object_name, coalesce(score, 0)::BIGINT AS spill_score,
       coalesce(sorts, 0) AS sort_spills, coalesce(hashes, 0) AS hash_spills,
       if(score IS NULL, if(sorts > 0, 'MISSED', 'CONTEXT_ONLY'), if(sorts > 0, 'CONFIRMED', 'UNPROVEN')) AS verdict
FROM (SELECT * FROM table_workload_scores WHERE metric = 'TEMPDB_SPILLS' AND score > 0)
FULL JOIN (
    SELECT server, database_name, schema_name, object_name,
           count(DISTINCT event_id) FILTER (spill_event = 'sort_warning') AS sorts,
           count(DISTINCT event_id) FILTER (spill_event = 'hash_warning') AS hashes
    FROM spill_attribution WHERE schema_name IS NOT NULL AND object_name IS NOT NULL GROUP BY ALL
) USING (server, database_name, schema_name, object_name)
