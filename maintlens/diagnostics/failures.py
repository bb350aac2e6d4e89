"""Reports on failed updates: repeated failures, consecutive failures, lock contention and clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.functions.basics import percent
from maintlens.functions.text import or_empty
from maintlens.log.updates import UPDATE_ORDER, update_order
from maintlens.names import (
    RUN_KEY,
    STATISTIC_KEY,
    STATISTIC_NAME_COLUMNS,
    TABLE,
    TABLE_NAME_COLUMNS,
    name_sort_order,
)
from maintlens.operators.groups import top_n, with_group_totals
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import (
    POSITION_COLUMN,
    OrderedGroups,
    running_count_if,
    group_sum,
    row_number,
    scan,
)
from maintlens.workspace import stage

LOCK_TIMEOUT_ERROR = 1222
MAX_CONTENDED_TABLES = 3


def failure_counts(
    outcomes: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the failure count and latest error for each statistic with a failed update."""
    return (
        outcomes.filter("failed")
        .groupBy(*STATISTIC_KEY)
        .agg(
            F.count("*").alias("fail_count"),
            F.count_distinct("error_number").alias("distinct_errors"),
            F.max("start_time").alias("last_failed_at"),
            F.max_by("error_number", update_order()).alias("last_error_number"),
            F.max_by("error_message", update_order()).alias("last_error_message"),
            (F.count("*") >= thresholds.repeated_failures).alias("repeated"),
        )
    )


def failing_statistics(
    outcomes: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top N statistics per server by failure count."""
    counts = failure_counts(outcomes, thresholds)
    sort_order = [F.desc("fail_count"), *name_sort_order(STATISTIC_NAME_COLUMNS)]
    ranked = top_n(counts, ["server"], sort_order, thresholds.top_n, "fail_rank")
    return ranked.select("server", "fail_rank", *counts.drop("server").columns)


def failure_streaks(
    runs: DataFrame, updates: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize streaks of consecutive failed updates for each run with a failure.

    Uses gaps-and-islands grouping: failures in a streak share the same running count of non-failed updates.
    A long streak is flagged ``elevated`` unless the run already stopped due to consecutive failures.
    """
    attempts = stage(
        updates.filter(F.col("run_label").isNotNull()).select(
            *RUN_KEY, *UPDATE_ORDER, "failed"
        ),
        "updates",
    )
    affected_run_attempts = skew_join(
        attempts,
        attempts.filter("failed").select(*RUN_KEY).distinct(),
        RUN_KEY,
        "left_semi",
    )
    streaks = (
        OrderedGroups.of(affected_run_attempts, RUN_KEY, UPDATE_ORDER)
        .scan(streak=running_count_if(~F.col("failed")))
        .rows.filter("failed")
        .groupBy(*RUN_KEY, "streak")
        .agg(
            F.count("*").alias("length"),
            F.min_by("log_id", POSITION_COLUMN).alias("first_log_id"),
        )
    )
    run_summary = streaks.groupBy(*RUN_KEY).agg(
        F.sum("length").alias("failures"),
        F.count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.min_by("first_log_id", F.struct(-F.col("length"), "streak")).alias(
            "first_log_id"
        ),
    )
    stopped_by_failures = F.col("stop_reason").eqNullSafe("CONSECUTIVE_FAILURES")
    return (
        run_summary.join(runs.select(*RUN_KEY, "stop_reason"), RUN_KEY)
        .withColumn(
            "elevated",
            (F.col("longest_streak") >= thresholds.failure_streak)
            & ~stopped_by_failures,
        )
        .drop("stop_reason")
    )


def contended_tables(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return tables with lock timeout errors, considering only runs with a finite lock timeout."""
    finite_timeout_runs = runs.filter(F.col("lock_timeout") >= 0).select(*RUN_KEY)
    is_lock_timeout = F.col("error_number") == LOCK_TIMEOUT_ERROR
    tables = (
        skew_join(updates, finite_timeout_runs, RUN_KEY, "left_semi")
        .groupBy(*TABLE)
        .agg(
            F.count_if(is_lock_timeout).alias("timeouts"),
            F.count_distinct(F.when(is_lock_timeout, F.col("run_label"))).alias(
                "runs_hit"
            ),
            F.count("*").alias("attempts"),
        )
        .filter(F.col("timeouts") > 0)
        .withColumn("timeout_pct", percent("timeouts", "attempts"))
    )
    return with_group_totals(tables, ["server"], server_timeouts=F.sum("timeouts"))


def lock_timeout_contention(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each server's top tables by lock timeout count."""
    tables = contended_tables(runs, updates)
    sort_order = [F.desc("timeouts"), *name_sort_order(TABLE_NAME_COLUMNS)]
    ranked = top_n(
        tables, ["server"], sort_order, MAX_CONTENDED_TABLES, "contention_rank"
    )
    return ranked.select("server", "contention_rank", *tables.drop("server").columns)


def failure_clustering(outcomes: DataFrame) -> DataFrame:
    """Break down each server's failures by error number, hour of day and table."""
    buckets = F.create_map(
        F.lit("ERROR"),
        F.col("error_number").cast("string"),
        F.lit("HOUR"),
        F.lpad(F.hour("start_time").cast("string"), 2, "0"),
        F.lit("TABLE"),
        F.concat_ws(".", *map(or_empty, TABLE_NAME_COLUMNS)),
    )
    counts = (
        outcomes.filter("failed")
        .select("server", F.explode(buckets).alias("dimension", "bucket"))
        .groupBy("server", "dimension", "bucket")
        .agg(F.count("*").alias("failures"))
    )
    ranked = scan(
        counts,
        ["server", "dimension"],
        [F.desc("failures"), "bucket"],
        all_failures=group_sum("failures"),
        cluster_rank=row_number(),
    )
    return ranked.select(
        *counts.columns,
        percent("failures", "all_failures").alias("share_pct"),
        "cluster_rank"
    )
