"""Attribute traced spills to the logged commands that caused them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import first_matching_label
from maintlens.functions.timing import instant
from maintlens.log.kinds import UPDATE
from maintlens.names import (
    DATABASE_KEY,
    STATISTIC_KEY,
    TABLE,
    TABLE_NAME_COLUMNS,
    lowercase_names,
)
from maintlens.operators.joins import interval_join, skew_join
from maintlens.traces.capture import SPILL_EVENTS, is_statistics_statement
from maintlens.workspace import materialize

MAX_COMMAND_DISPLAY_LENGTH = 300


def attribute_spills(
    events: DataFrame, log: DataFrame, servers: DataFrame, as_of: datetime
) -> DataFrame:
    """Join each spill from a statistics statement to every command running in its database at the time.

    Event timestamps are in UTC and log timestamps in server local time, so spill times are converted to
    local time first. A command with no end time is treated as running until ``as_of``.
    """
    spills = (
        lowercase_names(
            events.filter(
                F.col("event_name").isin(*SPILL_EVENTS) & is_statistics_statement()
            )
        )
        .select(
            "event_id",
            F.col("event_name").alias("spill_event"),
            "event_time",
            "session_id",
            *DATABASE_KEY,
        )
        .distinct()
    )
    local_time = F.col("event_time") + F.make_dt_interval(
        mins=F.col("utc_offset_minutes")
    )
    offsets = servers.select("server", "utc_offset_minutes")
    local_spills = materialize(
        skew_join(spills, offsets, ["server"]).withColumn(
            "event_time_local", local_time
        )
    )

    # A trace covers days but the log covers months, so filter to the spills' time range to reduce the shuffle.
    time_range = local_spills.agg(
        F.min("event_time_local"), F.max("event_time_local")
    ).first()
    min_time, max_time = (instant(time or as_of) for time in time_range)
    running_until = F.coalesce("end_time", instant(as_of))
    commands = lowercase_names(
        log.filter(
            UPDATE.matches()
            & (F.col("start_time") <= max_time)
            & (running_until >= min_time)
        )
    )
    return interval_join(
        local_spills,
        commands,
        DATABASE_KEY,
        "event_time_local",
        "start_time",
        running_until,
    ).select(
        "event_id",
        "log_id",
        "spill_event",
        "event_time_local",
        "session_id",
        *STATISTIC_KEY,
        "start_time",
        "end_time",
        F.substring("command", 1, MAX_COMMAND_DISPLAY_LENGTH).alias("command"),
    )


def check_predictions(
    attributed_spills: DataFrame, spill_scores: DataFrame
) -> DataFrame:
    """Compare the tables whose queries spill with the tables whose statistics updates spilled in the trace.

    Workload data only predicts spills. A traced sort spill is conclusive; a hash spill only provides context.
    """
    count_cols = {"sort_spills": "sort_warning", "hash_spills": "hash_warning"}
    observed = (
        attributed_spills.dropna(subset=TABLE_NAME_COLUMNS)
        .select(*TABLE, "event_id", "spill_event")
        .distinct()
        .groupBy(*TABLE)
        .agg(
            *[
                F.count_if(F.col("spill_event") == event).alias(name)
                for name, event in count_cols.items()
            ]
        )
    )
    predicted = spill_scores.filter(F.col("total") > 0).select(
        *TABLE, F.col("total").alias("spill_score")
    )
    is_predicted = F.col("spill_score") > 0
    has_sort_spill = F.col("sort_spills") > 0
    verdict = first_matching_label(
        {
            "CONFIRMED": is_predicted & has_sort_spill,
            "UNPROVEN": is_predicted,
            "MISSED": has_sort_spill,
        },
        "CONTEXT_ONLY",
    )
    return (
        predicted.join(observed, TABLE, "full")
        .fillna(0, ["spill_score", *count_cols])
        .withColumn("verdict", verdict)
    )
