SELECT server, row_number() OVER (PARTITION BY server, run_label ORDER BY cpu_ms DESC, log_id) AS workload_rank,
       run_label, log_id, database_name, schema_name, object_name, statistics_name, cpu_ms, position, quartile,
       coalesce(sort_order = 'QUERY_STORE', false) AS workload_order,
       coalesce(workload_order AND workload_rank <= 10 AND quartile > 2, false) AS deprioritized
FROM updates JOIN runs USING (server, run_label) WHERE scored
QUALIFY run_number = max(run_number) OVER (PARTITION BY server) AND workload_rank <= 20
