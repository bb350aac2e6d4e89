"""Streaming jobs over a data directory.

Each job processes the files added since its last run with the same ``output_dir`` and returns its stored
result. If ``every`` sets a trigger interval, such as ``"15 minutes"``, the job runs until it is stopped.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from maintlens.sources.tables import DEFAULT_AS_OF, read_stream, read_table, read_tables
from maintlens.streaming.events import StatementPairing, TraceCapture, WaitWindows
from maintlens.streaming.log_merge import LogMerge
from maintlens.streaming.runs import HealthHistory, RunStatus
from maintlens.workspace import new_scratch_path


def command_log_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge inserts, updates and deletes from the change feed into the stored command log."""
    job = LogMerge(spark, output_dir or new_scratch_path(spark, "merged-log"))
    job.start_from(read_table(spark, data_dir, "command_log"))
    return job.run(read_stream(spark, data_dir, "log_changes"), every).select(
        "log_id",
        "server",
        "command_type",
        "start_time",
        "end_time",
        "error_number",
        "error_message",
        "origin",
    )


def stream_run_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
) -> DataFrame:
    """Track run status from the log stream, marking runs with no END within ``hours`` as killed."""
    job = RunStatus(
        spark, output_dir or new_scratch_path(spark, "run-status"), as_of, hours
    )
    return job.run(read_stream(spark, data_dir, "command_log"), every)


def stream_health_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the health history from the log stream, recording each run exactly once."""
    job = HealthHistory(spark, output_dir or new_scratch_path(spark, "run-health"))
    return job.run(read_stream(spark, data_dir, "command_log"), every)


def trace_capture_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Filter the fleet's event stream by the capture rules and store the maintenance-related events."""
    servers, wait_type_map = read_tables(
        spark, data_dir, "fleet_servers", "wait_type_map"
    )
    job = TraceCapture(
        servers, wait_type_map, output_dir or new_scratch_path(spark, "captured-events")
    )
    return job.run(read_stream(spark, data_dir, "engine_events"), every)


def stream_wait_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    window_minutes: int = 60,
) -> DataFrame:
    """Aggregate long waits from the event stream by server, wait type and tumbling window."""
    servers, wait_type_map = read_tables(
        spark, data_dir, "fleet_servers", "wait_type_map"
    )
    output_dir = output_dir or new_scratch_path(spark, "wait-windows")
    job = WaitWindows(
        servers, wait_type_map, output_dir, timedelta(minutes=window_minutes)
    )
    return job.run(read_stream(spark, data_dir, "engine_events"), every)


def stream_statement_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_hours: int = 5,
) -> DataFrame:
    """Pair statement starts with their completions in the event stream and report unmatched starts."""
    job = StatementPairing(
        spark,
        output_dir or new_scratch_path(spark, "statement-pairs"),
        timedelta(hours=max_hours),
    )
    return job.run(read_stream(spark, data_dir, "engine_events"), every)
