-- Each engine event once, with its wait type and the tests that the capture rules share.
SELECT e.*, m.map_value AS wait_type, s.utc_offset_minutes, e.sql_text ILIKE '%UPDATE STATISTICS%' AS about_statistics,
       lower(left(e.sql_text, 200)) AS statement,
       event_name = 'wait_completed' AND duration_us > 1000000
           AND wait_type IN ('LCK_M_SCH_S', 'LCK_M_SCH_M', 'LCK_M_U', 'LCK_M_X', 'PAGEIOLATCH_SH', 'PAGEIOLATCH_EX',
                             'CXPACKET', 'NETWORK_IO') AS is_long_wait
FROM (SELECT DISTINCT * FROM engine_events) e
LEFT JOIN fleet_servers s ON s.server = e.server
LEFT JOIN wait_type_map m ON m.engine_version = s.engine_version AND m.map_key = e.wait_key
    AND m.map_name = 'wait_types'
