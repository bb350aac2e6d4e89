SELECT server, count(*) FILTER (heap = 1) AS heap_updates,
       count(DISTINCT [database_name, schema_name, object_name]) FILTER (heap = 1) AS heap_tables,
       sum(if(heap = 1, duration_ms, 0))::BIGINT AS heap_ms,
       sum(if(heap IS NULL, duration_ms, 0))::BIGINT AS unknown_ms,
       sum(duration_ms)::BIGINT AS total_ms, 100 * heap_ms / nullif(total_ms, 0) AS heap_pct,
       coalesce(heap_pct > 30, false) AS over_budget
FROM (SELECT *, try_cast(field['IsHeap'] AS BIGINT) AS heap FROM updates WHERE duration_ms IS NOT NULL)
GROUP BY server HAVING heap_updates > 0
