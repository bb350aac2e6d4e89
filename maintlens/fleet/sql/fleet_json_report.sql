SELECT s.*, (SELECT count(*) FROM fleet_findings f WHERE f.sweep_id = s.sweep_id) AS recommendations,
       (SELECT count(*) FROM cross_server_findings f WHERE f.sweep_id = s.sweep_id) AS cross_server,
       coalesce(d.detail_sets, 0) AS detail_sets, coalesce(d.detail_rows, 0) AS detail_rows,
       coalesce(d.null_cells, 0) AS null_cells
FROM fleet_sweep_summary s
LEFT JOIN (
    SELECT sweep_id, count(DISTINCT [server, set_name]) AS detail_sets, count(*) AS detail_rows,
           sum(len([1 FOR value IN map_values(cell) IF value IS NULL]))::BIGINT AS null_cells
    FROM answer_rows WHERE set_name <> 'ObfuscationMap' GROUP BY sweep_id
) d USING (sweep_id)
WHERE completed > 0
