-- The calls with the server that each names, if any.
SELECT *, nullif(lower(trim(server_entry, E' \t\r\n')), '') AS server FROM sweep_calls
