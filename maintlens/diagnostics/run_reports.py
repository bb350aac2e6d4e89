"""Per-run reports: detail, outcome, overhead and live progress."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.functions.basics import first_matching_label, is_true, or_zero, percent
from maintlens.functions.text import format_template
from maintlens.functions.timing import (
    duration_ms,
    elapsed_ms,
    in_lookback_window,
    instant,
)
from maintlens.functions.versions import (
    IDLE_TIME_AND_PASS_LOGGING_VERSION,
    version_at_least,
)
from maintlens.log.runs import latest_runs_first
from maintlens.log.updates import update_order, with_update_totals
from maintlens.names import RUN_KEY, STATISTIC_KEY
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import with_row_number

IDLE_TIMES = ["delay_wait_ms", "redo_wait_ms", "retry_backoff_ms", "queue_claim_ms"]

# Minimum number of finished updates needed for a reliable throughput estimate.
MIN_UPDATES_FOR_ETA = 5


def run_detail(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each run with its settings and update totals; ``recency`` is 1 for a server's latest run."""
    output_columns = [
        *RUN_KEY,
        "start_time",
        "end_time",
        "duration_ms",
        "is_killed",
        "version",
        "time_limit",
        "stop_reason",
        "stats_found",
        "stats_processed",
        "stats_remaining",
        "updates",
        "failed_updates",
        "coverage_pct",
    ]
    detail = with_update_totals(runs, updates).select(*output_columns, "start_log_id")
    return with_row_number(detail, ["server"], latest_runs_first(), "recency").drop(
        "start_log_id"
    )


def run_outcomes(runs: DataFrame) -> DataFrame:
    """Return each finished run's status and message. Finding work but processing none of it is an error."""
    has_failures = F.col("stats_failed") > 0
    is_noop = (F.col("stats_found") > 0) & (F.col("stats_processed") == 0)
    is_incomplete = F.col("stats_remaining") > 0
    status = first_matching_label(
        {"ERROR": has_failures | is_noop, "WARNING": is_incomplete}, "SUCCESS"
    )
    message = (
        F.when(
            has_failures,
            format_template(
                "Failed: {stats_failed} stat(s), {stats_remaining} remaining ({stop_reason})"
            ),
        )
        .when(is_noop, format_template("No stat(s) processed ({stop_reason})"))
        .when(
            is_incomplete,
            format_template(
                "Incomplete: {stats_remaining} stat(s) remaining ({stop_reason})"
            ),
        )
        .otherwise(
            format_template("All {stats_processed} stat(s) updated successfully")
        )
    )
    return runs.filter(~F.col("is_killed")).select(
        *RUN_KEY, status.alias("status"), message.alias("message")
    )


def run_overhead(
    runs: DataFrame, updates: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Split each timed run's duration into update time, measured idle time and unattributed overhead."""
    durations = with_update_totals(runs.filter("is_timed"), updates).select(
        *RUN_KEY,
        F.col("duration_ms").alias("run_ms"),
        "updates",
        "update_ms",
        sum(map(or_zero, IDLE_TIMES)).alias("idle_ms"),
        version_at_least("version", IDLE_TIME_AND_PASS_LOGGING_VERSION).alias(
            "idle_measured"
        ),
    )
    overhead_ms = F.greatest(
        F.col("run_ms") - F.col("update_ms") - F.col("idle_ms"), F.lit(0)
    )
    overhead_pct = percent(overhead_ms, "run_ms")
    meets_min_duration = F.col("run_ms") >= limits.overhead_min_run_minutes * 60_000
    return durations.withColumns(
        {
            "overhead_ms": overhead_ms,
            "overhead_pct": overhead_pct,
            "excessive": is_true(
                meets_min_duration & (overhead_pct > limits.overhead_pct)
            ),
        }
    )


def open_run_progress(
    runs: DataFrame, updates: DataFrame, as_of: datetime, lookback_hours: int = 24
) -> DataFrame:
    """Report progress and estimated remaining time for runs started within ``lookback_hours`` with no END marker.

    Parallel workers share a queue, so each one reports the combined progress of all workers.
    """
    open_runs = runs.filter(
        F.col("end_log_id").isNull()
        & in_lookback_window("start_time", timedelta(hours=lookback_hours), as_of)
    )
    progress = updates.groupBy(*RUN_KEY).agg(
        F.count("end_time").alias("closed_updates"),
        F.max(F.when(F.col("end_time").isNull(), update_order()))["log_id"].alias(
            "current_log_id"
        ),
        F.max("queue_total").alias("total"),
        F.max("done_by_all_workers").alias("done_by_all_workers"),
        F.avg("duration_ms").alias("mean_ms"),
    )
    closed_count = or_zero("closed_updates")
    done_count = F.greatest(
        closed_count, F.when(F.col("is_parallel"), F.col("done_by_all_workers"))
    )
    can_estimate = (closed_count >= MIN_UPDATES_FOR_ETA) & F.col("total").isNotNull()
    return open_runs.join(progress, RUN_KEY, "left").select(
        *RUN_KEY,
        duration_ms("start_time", instant(as_of)).alias("elapsed_ms"),
        closed_count.alias("closed_updates"),
        "current_log_id",
        "total",
        done_count.alias("done"),
        F.when(
            can_estimate,
            F.greatest(F.col("total") - done_count, F.lit(0)) * F.col("mean_ms"),
        ).alias("eta_ms"),
    )


def open_updates(
    runs: DataFrame, updates: DataFrame, as_of: datetime, lookback_hours: int = 24
) -> DataFrame:
    """Label updates with no end time as RUNNING, or ABANDONED once their run ends or ``lookback_hours`` elapse."""
    unfinished_updates = updates.filter(
        F.col("end_time").isNull() & (F.col("start_time") < instant(as_of))
    )
    may_be_running = F.col("end_log_id").isNull() & in_lookback_window(
        "start_time", timedelta(hours=lookback_hours), as_of
    )
    return skew_join(
        unfinished_updates, runs.select(*RUN_KEY, "end_log_id"), RUN_KEY, "left"
    ).select(
        "log_id",
        *STATISTIC_KEY,
        "run_label",
        "start_time",
        elapsed_ms("start_time", instant(as_of)).alias("open_ms"),
        F.when(may_be_running, "RUNNING").otherwise("ABANDONED").alias("state"),
    )
