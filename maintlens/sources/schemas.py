"""Schemas for all input tables. Timestamps are timezone-naive and in server-local time unless noted."""

_LOG_COLUMNS = """
    log_id bigint, server string, database_name string, schema_name string, object_name string,
    statistics_name string, command_type string, command string, start_time timestamp_ntz,
    end_time timestamp_ntz, error_number int, error_message string, extended_info string
"""

SCHEMAS = {
    # Each server's maintenance command log; extended_info is XML whose root element depends on command_type.
    "command_log": _LOG_COLUMNS,
    # CDC feed for the command log. Each row is a post-image; a higher change_id means a later change.
    "log_changes": f"change_id bigint, operation string, {_LOG_COLUMNS}",
    # Server inventory. utc_offset_minutes is local time minus UTC.
    "fleet_servers": """
        server string, engine_version int, utc_offset_minutes int, grade_overrides string,
        grade_weights string
    """,
    # Scheduled jobs with their explicit options; null options fall back to the preset.
    "maintenance_jobs": """
        job_id bigint, server string, job_name string, start_at timestamp_ntz, preset string,
        database_list string, table_list string, statistics_list string, exclude_tables string,
        exclude_statistics string, target_norecompute string, filtered_mode string, skip_cci boolean,
        skip_ncci boolean, modification_threshold bigint, stale_hours int, time_limit int,
        stop_by_time string, batch_limit int, sort_order string, query_store string, mop_up_pass string,
        sample_percent int, long_running_minutes int, first_time_cap_rows bigint, critical_tables string,
        critical_sample_percent int, critical_first boolean
    """,
    # Current snapshot of all statistics.
    "stat_catalog": """
        stat_id bigint, server string, database_name string, schema_name string, object_name string,
        statistics_name string, is_system_database boolean, in_availability_group boolean,
        modification_counter bigint, row_count bigint, unfiltered_rows bigint, table_rows bigint,
        page_count bigint, last_updated timestamp_ntz, no_recompute boolean, auto_created boolean,
        stat_filter string, index_filter string, n_columns int, has_cci boolean, has_ncci boolean,
        has_row_security boolean, has_computed_column boolean, is_stretched boolean
    """,
    # Stored query plans.
    "query_plans": "plan_id bigint, server string, database_name string, is_forced boolean, plan_xml string",
    # Runtime totals per plan and collection interval.
    "plan_runtime": """
        runtime_id bigint, plan_id bigint, last_execution_time timestamp_ntz, executions bigint,
        cpu_ms bigint, duration_ms bigint, logical_reads bigint, physical_reads bigint,
        memory_grant_kb bigint, tempdb_pages bigint, waits array<struct<wait_category: int, wait_ms: bigint>>
    """,
    # Snapshots of forced-plan failure counters, taken before and after runs.
    "forced_plan_snapshots": """
        plan_id bigint, server string, run_label string, database_name string, phase string,
        forcing_type int, failure_count bigint, failure_reason string
    """,
    # The unfiltered live event feed, in UTC. An event may be delivered more than once.
    "engine_events": """
        event_id bigint, server string, event_name string, event_time timestamp_ntz,
        received_at timestamp_ntz, session_id bigint, database_name string, duration_us bigint,
        cpu_time_us bigint, logical_reads bigint, sql_text string, wait_key bigint, severity int,
        error_number int
    """,
    # Polled snapshots of each server's ring buffer of filtered events, in UTC.
    "trace_buffers": "buffer_id bigint, server string, polled_at timestamp_ntz, target_data string",
    # Per-server diagnostic calls made by fleet sweeps, with the unnamed result sets they returned.
    "sweep_calls": """
        call_id bigint, sweep_id bigint, server_entry string, called_at timestamp_ntz,
        elapsed_seconds double, error_text string,
        result_tables array<struct<column_names: array<string>, cells: array<array<string>>>>
    """,
    # Lookup tables for engine codes. Keys differ by engine version.
    "wait_type_map": "map_key bigint, engine_version int, map_name string, map_value string",
}
