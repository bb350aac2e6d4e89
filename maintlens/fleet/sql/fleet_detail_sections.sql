SELECT sweep_id, server, set_name, row_num, column_num, column_names[column_num] AS column_name,
       coalesce(row_cells[column_num], if(set_name = 'RunHealth', 'N/A', '')) AS value,
       greatest(row_count - shown, 0) AS more_rows
FROM (
    SELECT *, generate_subscripts(column_names, 1)::INT AS column_num,
           CASE set_name WHEN 'Dashboard' THEN 20 WHEN 'RunHealth' THEN 1 WHEN 'EfficacyTrend' THEN 8
                WHEN 'Recommendations' THEN 0 WHEN 'ObfuscationMap' THEN 0 ELSE 5 END AS shown
    FROM answer_rows
)
WHERE row_num <= shown
