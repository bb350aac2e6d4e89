SELECT server, database_name, schema_name, object_name, statistics_name, min(depth) AS min_depth,
       max(depth) AS max_depth,
       row_number() OVER (
           PARTITION BY server ORDER BY sum(depth) DESC, database_name, schema_name, object_name, statistics_name
       ) AS depth_rank,
       bool_or(truncated) AS truncated
FROM remaining_queue
JOIN (SELECT * FROM runs WHERE NOT is_killed QUALIFY row_number() OVER (PARTITION BY server
    ORDER BY run_number DESC) <= 3)
     USING (server, run_label)
GROUP BY server, database_name, schema_name, object_name, statistics_name HAVING count(*) = 3
