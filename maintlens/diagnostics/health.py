"""Run health per server: completion, stop reasons, throughput and backlog."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maintlens.diagnostics.concurrency import with_completion
from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.functions.basics import (
    first_matching_label,
    is_true,
    percent,
    int_divide,
    sum_if,
)
from maintlens.functions.text import entries
from maintlens.functions.timing import epoch_us, in_lookback_window, week_start
from maintlens.log.remainders import queued_statistics
from maintlens.log.runs import latest_runs_first, run_order
from maintlens.log.updates import RUN_TOTALS, coverage_pct, with_update_totals
from maintlens.names import RUN_KEY, STATISTIC_KEY, STATISTIC_NAME_COLUMNS
from maintlens.operators.groups import top_n, union_all, with_group_totals
from maintlens.operators.joins import prefilter_by_keys, skew_join
from maintlens.operators.ordered import preceding_max, with_row_number, scan
from maintlens.workspace import materialize

# Stop reasons indicating that a run ended early to protect the server.
SAFETY_STOPS = (
    "TEMPDB_PRESSURE",
    "AG_REDO_QUEUE",
    "LOG_SPACE_HIGH",
    "IO_CORRUPTION",
    "FAIL_FAST",
    "CONSECUTIVE_FAILURES",
    "BATCH_LIMIT",
)

# Actionable warning codes. All other codes are informational.
ENVIRONMENTAL_WARNINGS = (
    "LOW_UPTIME",
    "BACKUP_RUNNING",
    "AG_REDO_ELEVATED",
    "TEMPDB_LOW",
    "LOG_SPACE_HIGH",
    "IO_CORRUPTION",
    "CONSECUTIVE_FAILURES_ELEVATED",
    "QS_FORCED_PLAN_FAILURE_DELTA",
)

# With fewer runs than this in either window, the sample is too small to rate a slowdown as critical.
MIN_RUNS_FOR_CRITICAL = 5

_HOUR_US = 3_600_000_000


def compute_run_metrics(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute update totals and completion per run, as input to health summaries and grades."""
    return with_completion(
        with_update_totals(runs, updates), "duration_ms", *RUN_TOTALS
    )


def run_health_summary(run_metrics: DataFrame) -> DataFrame:
    """Aggregate run counts, killed runs, completion and workload coverage per server."""
    return run_metrics.groupBy("server").agg(
        F.count("*").alias("total_runs"),
        F.count_if("is_killed").alias("killed_runs"),
        F.count_if(F.col("stop_reason") == "TIME_LIMIT").alias("time_limit_runs"),
        F.count_if(~F.col("is_gradable")).alias("by_design_stops"),
        (F.avg(F.when(F.col("is_timed"), F.col("duration_ms"))) / 1000).alias(
            "avg_duration_sec"
        ),
        F.avg("completion_pct").alias("avg_completion_pct"),
        F.sum("updates").alias("updates"),
        F.sum("failed_updates").alias("failed_updates"),
        coverage_pct().alias("coverage_pct"),
        F.max("start_time").alias("last_start"),
    )


def weekly_health_trend(runs: DataFrame) -> DataFrame:
    """Compute each server's weekly totals and the change from its previous week with runs."""
    weekly_totals = runs.groupBy(
        "server", week_start("start_time").alias("week_start")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if("is_killed").alias("killed_runs"),
        F.sum("stats_processed").alias("processed"),
        F.sum("stats_remaining").alias("remaining"),
    )
    # Each server has at most one row per week, so a plain window has no skew risk.
    week_window = Window.partitionBy("server").orderBy("week_start")
    changes = {
        "killed_change": "killed_runs",
        "processed_change": "processed",
        "remaining_change": "remaining",
    }
    return weekly_totals.withColumns(
        {
            "previous_week": F.lag("week_start").over(week_window),
            **{
                change: F.col(total) - F.lag(total).over(week_window)
                for change, total in changes.items()
            },
        }
    )


def stop_reason_shares(
    runs: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Break down each server's runs by stop reason, flagging time limit exhaustion and recurring safety stops."""
    reason = F.when(F.col("is_killed"), "KILLED").otherwise(
        F.coalesce("stop_reason", F.lit("UNKNOWN"))
    )
    counts = runs.groupBy("server", reason.alias("stop_reason")).agg(
        F.count("*").alias("runs"),
        F.max("start_time").alias("last_seen"),
        F.bool_or("is_parallel").alias("any_parallel"),
    )
    # Each server has at most one row per stop reason, so a plain window has no skew risk.
    shares = counts.withColumn(
        "share_pct", percent("runs", F.sum("runs").over(Window.partitionBy("server")))
    )
    is_exhausted = (F.col("stop_reason") == "TIME_LIMIT") & (
        F.col("share_pct") > limits.exhaustion_pct
    )
    return shares.select(
        "server",
        "stop_reason",
        "runs",
        "share_pct",
        "last_seen",
        is_exhausted.alias("time_limit_exhausted"),
        (is_exhausted & ~F.col("any_parallel")).alias("parallel_opportunity"),
        (F.col("stop_reason").isin(*SAFETY_STOPS) & (F.col("runs") >= 2)).alias(
            "recurring_safety_stop"
        ),
    )


def warning_codes() -> Column:
    """Return an array of a run's distinct warning codes."""
    return F.array_distinct(entries("warning_codes", "|"))


def recurring_warnings(runs: DataFrame) -> DataFrame:
    """Find warning codes seen in at least two of a server's runs, and count the servers where each recurs."""
    recurring = (
        runs.select("server", "start_time", F.explode(warning_codes()).alias("code"))
        .groupBy("server", "code")
        .agg(
            F.count("*").alias("runs"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
        .filter(F.col("runs") >= 2)
    )
    severity = F.when(F.col("code").isin(*ENVIRONMENTAL_WARNINGS), "WARNING").otherwise(
        "INFO"
    )
    return with_group_totals(
        recurring, ["code"], fleet_servers=F.count("*")
    ).withColumn("severity", severity)


def degrading_throughput(
    runs: DataFrame, as_of: datetime, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare seconds per statistic between the latest time window and the preceding one.

    Older runs are excluded from the baseline, so the result doesn't depend on how much history was loaded.
    """
    lookback = timedelta(days=limits.throughput_days)
    is_recent = in_lookback_window("start_time", lookback, as_of)

    def seconds_per_statistic(in_period: Column) -> Column:
        return F.try_divide(
            sum_if(in_period, "duration_ms") / 1000,
            sum_if(in_period, "stats_processed"),
        )

    throughput = (
        runs.filter(
            F.col("is_timed")
            & (F.col("stats_processed") > 0)
            & in_lookback_window("start_time", 2 * lookback, as_of)
        )
        .groupBy("server")
        .agg(
            F.count_if(is_recent).alias("recent_runs"),
            F.count_if(~is_recent).alias("prior_runs"),
            seconds_per_statistic(is_recent).alias("recent_sec_per_stat"),
            seconds_per_statistic(~is_recent).alias("prior_sec_per_stat"),
            F.bool_or(is_recent & F.col("is_parallel")).alias("already_parallel"),
        )
    )
    min_run_count = F.least("recent_runs", "prior_runs")
    ratio = F.try_divide("recent_sec_per_stat", "prior_sec_per_stat")
    is_degraded = is_true(ratio > limits.throughput_ratio)
    severity = F.when(min_run_count < MIN_RUNS_FOR_CRITICAL, "WARNING").otherwise(
        "CRITICAL"
    )
    result_columns = {
        "ratio": ratio,
        "severity": F.when(is_degraded, severity),
        "advise_parallel": is_degraded & ~F.col("already_parallel"),
    }
    return (
        throughput.filter(min_run_count > 0)
        .withColumns(result_columns)
        .drop("already_parallel")
    )


def silent_noop_runs(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Find runs that completed normally but processed none of the work found, plus unconfirmed and by-design no-ops.

    A worker that joins a drained queue also processes nothing, so a no-op is confirmed only if no overlapping
    run on the server processed anything and no update started there during the run.
    """
    processed = F.col("stats_processed")
    is_completed = F.col("stop_reason").isin("COMPLETED", "PARALLEL_COMPLETE")
    should_have_processed = (
        F.col("is_timed") & is_completed & (F.col("stats_found") > 0)
    )
    verdict = first_matching_label(
        {
            "SILENT_NOOP_RUN": should_have_processed & (processed == 0),
            "NOOP_UNCONFIRMED": should_have_processed & processed.isNull(),
            "AG_SECONDARY_BY_DESIGN": ~F.col("is_gradable"),
        }
    )
    evidence_columns = [
        "start_time",
        "duration_ms",
        "is_parallel",
        "version",
        "stats_found",
        "stats_remaining",
    ]
    has_processed = F.col("is_timed") & (processed > 0)
    classified = materialize(
        runs.select(
            *RUN_KEY,
            verdict.alias("verdict"),
            *evidence_columns,
            "end_time",
            has_processed.alias("worked"),
        )
    )

    is_candidate = F.col("verdict") == "SILENT_NOOP_RUN"
    confirmed = _filter_without_concurrent_activity(
        classified.filter(is_candidate), classified.filter("worked"), updates
    )
    return union_all([confirmed, classified.filter(~is_candidate)]).select(
        *RUN_KEY, "verdict", *evidence_columns
    )


def _filter_without_concurrent_activity(
    candidates: DataFrame, working_runs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Keep candidate runs that overlap no working run or update start on the same server."""

    def hour_bucket(time_column: str) -> Column:
        return int_divide(epoch_us(time_column), _HOUR_US)

    hours = candidates.select(
        "server",
        F.explode(F.sequence(hour_bucket("start_time"), hour_bucket("end_time"))).alias(
            "hour"
        ),
    )
    join_keys = ["server", "hour"]
    same_hour_updates = skew_join(
        prefilter_by_keys(
            updates.withColumn("hour", hour_bucket("start_time")), hours, join_keys
        ),
        hours.distinct(),
        join_keys,
    )
    activity = union_all(
        [working_runs, same_hour_updates.select("server", "start_time")]
    ).select(
        "server",
        F.col("start_time").alias("time"),
        F.coalesce("end_time", "start_time").alias("busy_until"),
    )
    timeline = union_all(
        [activity.distinct(), candidates.withColumn("time", F.col("end_time"))]
    )
    order = ["time", F.asc_nulls_first("run_label"), "busy_until"]
    with_last_busy = scan(
        timeline, ["server"], order, last_busy=preceding_max("busy_until")
    )
    return with_last_busy.filter(
        F.col("run_label").isNotNull()
        & ~is_true(F.col("last_busy") >= F.col("start_time"))
    )


def stale_backlog(
    runs: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check whether a backlog persists across each server's latest finished runs.

    If no run processed anything, throughput isn't the cause and the verdict is NOOP_ONLY.
    """
    finished_runs = runs.filter(~F.col("is_killed")).select(
        "server", run_order().alias("order"), "stats_remaining", "stats_processed"
    )
    has_backlog = is_true(F.col("stats_remaining") > 0)
    summary = (
        with_group_totals(
            finished_runs,
            ["server"],
            last_clear=F.max(F.when(~has_backlog, F.col("order"))),
        )
        .groupBy("server")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(has_backlog).alias("backlog_runs"),
            F.count_if(~is_true(F.col("order") <= F.col("last_clear"))).alias(
                "current_streak"
            ),
            F.max_by("stats_remaining", "order").alias("latest_remaining"),
            F.avg("stats_remaining").alias("avg_remaining"),
            F.bool_and(F.col("stats_processed").eqNullSafe(0)).alias("only_noops"),
        )
    )
    verdict = first_matching_label(
        {
            "NOOP_ONLY": F.col("only_noops"),
            "STALE_BACKLOG": F.col("current_streak") >= limits.backlog_runs,
        },
        "CLEAR",
    )
    return summary.withColumn("verdict", verdict).drop("only_noops")


def find_always_skipped_statistics(
    runs: DataFrame, remainders: DataFrame, limits: Thresholds
) -> DataFrame:
    """Find statistics left in the queue by all of a server's latest finished runs."""
    finished_runs = runs.filter(~F.col("is_killed"))
    latest_run_keys = top_n(
        finished_runs, ["server"], latest_runs_first(), limits.skipped_runs, "recency"
    ).select(*RUN_KEY)
    return (
        queued_statistics(skew_join(remainders, latest_run_keys, RUN_KEY, "left_semi"))
        .groupBy(*STATISTIC_KEY)
        .agg(
            F.count("*").alias("runs"),
            F.min("depth").alias("min_depth"),
            F.max("depth").alias("max_depth"),
            F.sum("depth").alias("summed_depth"),
            F.bool_or("truncated").alias("truncated"),
        )
        .filter(F.col("runs") == limits.skipped_runs)
    )


def rank_always_skipped_statistics(
    runs: DataFrame, remainders: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank each server's always-skipped statistics by total queue depth, descending."""
    order = [F.desc("summed_depth"), *STATISTIC_NAME_COLUMNS]
    ranked = with_row_number(
        find_always_skipped_statistics(runs, remainders, limits),
        ["server"],
        order,
        "depth_rank",
    )
    return ranked.select(
        *STATISTIC_KEY, "min_depth", "max_depth", "depth_rank", "truncated"
    )
