SELECT server, database_name, code, count(*) AS statistics, count(DISTINCT [schema_name, object_name]) AS table_count,
       first(stat_id ORDER BY page_count DESC, stat_id) AS example_stat_id
FROM (
    SELECT *, unnest(['WIDE_STATS', 'FILTER_MISMATCH', 'COLUMNSTORE_CONTEXT', 'RLS_DETECTED', 'COMPUTED_COLUMN',
                      'STRETCH_SKIPPED']) AS code,
           unnest([n_columns > 8, index_filter IS NOT NULL AND lower(stat_filter) IS DISTINCT FROM lower(index_filter),
                   has_cci OR has_ncci, has_row_security, has_computed_column, is_stretched]) AS raised
    FROM catalog_rows
)
WHERE raised GROUP BY ALL
