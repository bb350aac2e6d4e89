SELECT server, dimension, bucket, count(*) AS failures,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY server, dimension) AS share_pct,
       row_number() OVER (PARTITION BY server, dimension ORDER BY count(*) DESC, bucket) AS cluster_rank
FROM (
    SELECT server, unnest(['ERROR', 'HOUR', 'TABLE']) AS dimension,
           unnest([error_number::TEXT, strftime(start_time, '%H'),
                   concat(database_name, '.', schema_name, '.', object_name)]) AS bucket
    FROM updates WHERE failed
)
GROUP BY server, dimension, bucket
