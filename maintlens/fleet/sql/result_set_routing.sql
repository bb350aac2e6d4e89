SELECT call_id, table_num, sweep_id, server, row_count, set_name,
       CASE WHEN set_name IS NULL THEN 'UNMATCHED' WHEN used THEN 'USED' ELSE 'REPLACED' END AS status
FROM answer_tables
