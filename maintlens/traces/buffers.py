"""Parse the XML of ring-buffer polls into events and report on those events.

Consecutive polls overlap and events have no id, so events are deduplicated on all of their fields.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maintlens.functions.basics import lookup, int_divide
from maintlens.functions.text import trim_to_null
from maintlens.functions.timing import parse_iso_time
from maintlens.functions.xml import is_well_formed, with_parsed_xml
from maintlens.sources.store import AppendTable, KeyedTable
from maintlens.traces.capture import MAX_DISPLAY_CHARS, SPILL_EVENTS, micros_to_millis
from maintlens.workspace import run_concurrently, stage

EVENTS = "events"
SIGHTINGS = "sightings"
QUARANTINE = "quarantine"

RUN_MARKER = "|Run:"
EVIDENCE_CLASSES = {
    "sort_warning": "PRIMARY (proof)",
    "hash_warning": "SECONDARY (context)",
}

_CHILDREN_SCHEMA = (
    "array<struct<_name: string, value: array<string>, text: array<string>>>"
)
_SCHEMA = f"event array<struct<_name: string, _timestamp: string, data: {_CHILDREN_SCHEMA}, action: {_CHILDREN_SCHEMA}>>"

# Maps each event field to (child element, subfield holding the value, data type).
_EVENT_FIELDS = {
    "duration": ("data", "value", "bigint"),
    "cpu_time": ("data", "value", "bigint"),
    "logical_reads": ("data", "value", "bigint"),
    "severity": ("data", "value", "bigint"),
    "error_number": ("data", "value", "bigint"),
    "wait_type": ("data", "text", "string"),
    "sort_warning_type": ("data", "text", "string"),
    "session_id": ("action", "value", "bigint"),
    "database_name": ("action", "value", "string"),
    "sql_text": ("action", "value", "string"),
    "context_info": ("action", "value", "string"),
}

_EVENT_KEY_COLUMNS = ["server", "event_name", "event_time", *_EVENT_FIELDS]


def _extract_field(name: str) -> Column:
    element, field, data_type = _EVENT_FIELDS[name]
    text = F.expr(
        f"get(get({element}, int(array_position({element}._name, '{name}')) - 1).{field}, 0)"
    )
    return trim_to_null(text).try_cast(data_type).alias(name)


def _parse_polls(polls: DataFrame) -> DataFrame:
    return with_parsed_xml(
        polls, "document", "target_data", "RingBufferTarget", _SCHEMA
    )


def _explode_events(parsed: DataFrame) -> DataFrame:
    """Return one row per event element. A truncated document yields no rows, even for its complete events."""
    poll_cols = ["buffer_id", "server", "polled_at"]
    header_cols = [
        F.col("_name").alias("event_name"),
        parse_iso_time("_timestamp").alias("event_time"),
    ]
    return parsed.select(*poll_cols, F.inline("document.event")).select(
        *poll_cols, *header_cols, *map(_extract_field, _EVENT_FIELDS)
    )


def buffered_events(polls: DataFrame) -> DataFrame:
    """Return the events, deduplicated across overlapping polls."""
    return _explode_events(_parse_polls(polls)).select(*_EVENT_KEY_COLUMNS).distinct()


def _normalize_events(seen: DataFrame) -> DataFrame:
    key_json = F.to_json(
        F.struct(*_EVENT_KEY_COLUMNS),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return seen.select(
        F.unhex(F.sha2(key_json, 256)).alias("event_key"),
        "server",
        "event_name",
        "event_time",
        "session_id",
        F.lower("database_name").alias("database_name"),
        micros_to_millis("duration").alias("duration_ms"),
        micros_to_millis("cpu_time").alias("cpu_ms"),
        "logical_reads",
        "error_number",
        "wait_type",
        F.substring("sql_text", 1, MAX_DISPLAY_CHARS).alias("sql_text"),
        F.lit(1).cast("bigint").alias("polls"),
        F.col("polled_at").alias("first_polled_at"),
        F.col("event_time").cast("date").alias("day"),
    )


def _aggregate_poll_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(*events.drop("polls", "first_polled_at").columns).agg(
        F.sum("polls").alias("polls"), F.min("first_polled_at").alias("first_polled_at")
    )


def load_polls(polls: DataFrame, output_dir: str) -> DataFrame:
    """Merge new polls into the stored event table, quarantine malformed XML and return the events.

    Loading is idempotent: previously loaded polls are skipped by ``buffer_id``. Each document is parsed once,
    and only the day partitions for these polls and their events are read.
    """
    spark = polls.sparkSession
    is_malformed = F.col("document").isNull() & ~is_well_formed("target_data")
    parsed = stage(
        _parse_polls(polls).withColumn(
            "target_data", F.when(is_malformed, F.col("target_data"))
        ),
        "polls",
    )
    malformed_polls = parsed.filter(F.isnotnull("target_data")).select(polls.columns)
    poll_events = (
        _explode_events(parsed)
        .distinct()
        .withColumn("day", F.col("polled_at").cast("date"))
    )

    quarantine = AppendTable(spark, f"{output_dir}/{QUARANTINE}", polls.schema)
    ledger = AppendTable(spark, f"{output_dir}/{SIGHTINGS}", poll_events.schema, "day")
    appends = {quarantine: malformed_polls, ledger: poll_events}
    run_concurrently(
        spark,
        [
            partial(table.append_unseen, df, ["buffer_id"])
            for table, df in appends.items()
        ],
    )

    events = KeyedTable(
        spark,
        f"{output_dir}/{EVENTS}",
        _normalize_events(poll_events).schema,
        ["event_key"],
        "day",
    )
    events.catch_up(ledger, _normalize_events, _aggregate_poll_counts)
    return events.read().drop("event_key", "day")


def _rank_within_server(metric_col: str, tiebreak_col: str) -> Column:
    # Each server has only one row per event type or wait type, so this window has no skew risk.
    window = Window.partitionBy("server").orderBy(
        F.desc_nulls_last(metric_col), F.asc_nulls_last(tiebreak_col)
    )
    return F.row_number().over(window).cast("bigint")


def event_counts(events: DataFrame) -> DataFrame:
    """Count each server's events by type and rank the types by descending count."""
    counts = events.groupBy("server", "event_name").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return counts.withColumn(
        "count_rank", _rank_within_server("event_count", "event_name")
    )


def wait_statistics(events: DataFrame) -> DataFrame:
    """Aggregate each server's waits by type and rank the types by descending total duration.

    Durations are summed before being truncated to milliseconds.
    """
    mean_us = int_divide(F.sum("duration"), F.nullif(F.count("duration"), F.lit(0)))
    totals = (
        events.filter(F.col("event_name") == "wait_completed")
        .groupBy("server", "wait_type")
        .agg(
            F.count("*").alias("wait_count"),
            micros_to_millis(F.sum("duration")).alias("total_duration_ms"),
            micros_to_millis(mean_us).alias("avg_duration_ms"),
        )
    )
    return totals.withColumn(
        "wait_rank", _rank_within_server("total_duration_ms", "wait_type")
    )


def spill_evidence(events: DataFrame) -> DataFrame:
    """Return spills with the run label parsed from ``context_info``. Only sort spills are conclusive evidence."""
    context_info = F.col("context_info")
    return events.filter(F.col("event_name").isin(*SPILL_EVENTS)).select(
        "server",
        F.col("event_name").alias("spill_event"),
        lookup("event_name", EVIDENCE_CLASSES).alias("evidence_class"),
        F.col("event_time").alias("event_time_utc"),
        "session_id",
        F.lower("database_name").alias("database_name"),
        "sort_warning_type",
        F.substring(context_info, 1, 256).alias("context_info"),
        F.substring("sql_text", 1, 300).alias("sql_text"),
        F.when(
            context_info.contains(RUN_MARKER),
            F.substring_index(context_info, RUN_MARKER, -1),
        ).alias("run_label"),
    )
