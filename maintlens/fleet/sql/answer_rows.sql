-- Every row of the tables in use, also as a map from lower-cased column name to cell.
SELECT *, map_from_entries([(name, row_cells[list_position(names, name)]) FOR name IN list_distinct(names)]) AS cell
FROM (
    SELECT * EXCLUDE (cells), unnest(cells) AS row_cells, generate_subscripts(cells, 1)::INT AS row_num
    FROM answer_tables WHERE used
)
