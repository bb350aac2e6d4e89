"""Trace reports and jobs over a data directory. Jobs write to ``output_dir``, or to a scratch path by default."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from maintlens.sources.tables import DEFAULT_AS_OF, read_table, read_tables
from maintlens.traces import buffers, capture, spills, statements
from maintlens.workload.scores import (
    DEFAULT_SELECTION,
    PlanSelection,
    compute_table_scores,
)
from maintlens.workspace import new_scratch_path


def _read_buffered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return buffers.buffered_events(read_table(spark, data_dir, "trace_buffers"))


def trace_buffer_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ring-buffer polls into a stored event table, deduplicating events across overlapping polls."""
    polls = read_table(spark, data_dir, "trace_buffers")
    return buffers.load_polls(
        polls, output_dir or new_scratch_path(spark, "buffered-events")
    )


def trace_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured events by server and event type."""
    return buffers.event_counts(_read_buffered_events(spark, data_dir))


def wait_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and average duration of captured waits by server and wait type."""
    return buffers.wait_statistics(_read_buffered_events(spark, data_dir))


def spill_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured sort and hash spills with their run labels."""
    return buffers.spill_evidence(_read_buffered_events(spark, data_dir))


def missing_wait_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the watched wait types for each server's engine version and list any that are missing."""
    return capture.missing_wait_types(
        *read_tables(spark, data_dir, "fleet_servers", "wait_type_map")
    )


def statement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair statement starts with their completions, keeping unmatched starts."""
    return statements.correlate_statements(
        statements.statement_events(read_table(spark, data_dir, "engine_events"))
    )


def spill_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Attribute each traced spill to the logged statistics commands running at the time."""
    events, log, servers = read_tables(
        spark, data_dir, "engine_events", "command_log", "fleet_servers"
    )
    return spills.attribute_spills(events, log, servers, as_of)


def spill_prediction_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    selection: PlanSelection = DEFAULT_SELECTION,
) -> DataFrame:
    """Compare the tables predicted to spill from workload data with the tables observed to spill."""
    plans, runtime = read_tables(spark, data_dir, "query_plans", "plan_runtime")
    scores = compute_table_scores(plans, runtime, as_of, ["TEMPDB_SPILLS"], selection)
    return spills.check_predictions(spill_attribution(spark, data_dir, as_of), scores)
