"""Reports on whether the statistics with the highest query CPU are refreshed first."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.functions.basics import first_matching_label, is_true, percent
from maintlens.functions.timing import (
    duration_ms,
    in_lookback_window,
    interval,
    week_start,
)
from maintlens.log.runs import RUN_ORDER, latest_runs_first, own_completion_pct
from maintlens.log.updates import (
    coverage_pct,
    mean_update_ms,
    quartile,
    with_pass_totals,
    with_totals,
)
from maintlens.names import RUN_KEY, STATISTIC_KEY, STATISTIC_NAME_COLUMNS
from maintlens.operators.groups import first_per_group, top_n
from maintlens.operators.joins import prefilter_by_keys, skew_join
from maintlens.operators.ordered import previous_non_null, recency, scan
from maintlens.workspace import materialize

# Update columns required by the high-CPU reports. They are read twice, so materialize them first.
HIGH_CPU_COLUMNS = [
    *STATISTIC_KEY,
    "run_label",
    "log_id",
    "position",
    "cpu_ms",
    "scored",
    "succeeded",
    "end_time",
    "duration_ms",
]

# Run columns required by the weekly trend and run detail reports, in addition to the totals.
EFFICACY_RUN_COLUMNS = [
    *RUN_KEY,
    *RUN_ORDER,
    "is_killed",
    "stats_processed",
    "stats_found",
]

HIGH_CPU_UPDATES = 10
WORKLOAD_ORDER = "QUERY_STORE"

# Minimum time that must remain before the time limit for a mop-up pass to start.
MOP_UP_MIN_MS = 60_000


def _cpu_desc_order() -> list[Column]:
    return [F.desc("cpu_ms"), F.asc("log_id")]


def with_high_cpu_updates(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each run's update totals and ``high_cpu``, an array of its top ten scored updates by query CPU."""
    refreshed_at = F.when(F.col("succeeded"), F.col("end_time"))
    run_updates = updates.filter(F.col("run_label").isNotNull()).withColumn(
        "refreshed_at", refreshed_at
    )
    high_cpu = (
        top_n(
            run_updates.filter("scored"),
            RUN_KEY,
            _cpu_desc_order(),
            HIGH_CPU_UPDATES,
            "rank",
        )
        .groupBy(*RUN_KEY)
        .agg(F.collect_list(F.struct("position", "refreshed_at")).alias("high_cpu"))
    )
    total_columns = [
        "updates",
        "scored_updates",
        "timed_updates",
        "update_ms",
        "last_position",
    ]
    joined = with_totals(runs, updates, *total_columns).join(high_cpu, RUN_KEY, "left")
    return joined.withColumn("high_cpu", F.coalesce("high_cpu", F.array()))


def _count_high_cpu(predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter("high_cpu", predicate)).cast("bigint")


def _high_cpu_updates_with_quartile() -> Column:
    """Return an aggregate expression counting the high-CPU updates that have a quartile, across runs."""
    return F.sum(_count_high_cpu(lambda update: update["position"] > 0))


def _first_quartile_pct() -> Column:
    """Return an aggregate expression for the first-quartile percentage of high-CPU updates that have a quartile."""
    first_quartile_count = _count_high_cpu(
        lambda update: quartile(update["position"]) == 1
    )
    return percent(F.sum(first_quartile_count), _high_cpu_updates_with_quartile())


def efficacy_weekly_trend(runs_with_high_cpu: DataFrame) -> DataFrame:
    """Compute the first-quartile share of high-CPU updates and workload coverage drift per server and week."""
    weekly_metrics = (
        runs_with_high_cpu.filter(F.col("updates") > 0)
        .groupBy("server", week_start("start_time").alias("week_start"))
        .agg(
            F.count("*").alias("runs"),
            _high_cpu_updates_with_quartile().alias("high_cpu_updates"),
            _first_quartile_pct().alias("first_quartile_pct"),
            coverage_pct().alias("coverage_pct"),
        )
    )
    # Each server has at most one row per calendar week, so a plain window has no skew risk.
    week_window = Window.partitionBy("server").orderBy("week_start")
    delta = F.col("first_quartile_pct") - F.lag("first_quartile_pct").over(week_window)
    return weekly_metrics.withColumns(
        {
            "coverage_drift": F.col("coverage_pct")
            - F.lag("coverage_pct").over(week_window),
            "trend_direction": first_matching_label(
                {"IMPROVING": delta > 0, "DECLINING": delta < 0, "STABLE": delta == 0}
            ),
        }
    )


def run_efficacy(
    runs_with_high_cpu: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute each recent finished run's time to refresh its high-CPU statistics, and the change from the prior run."""
    is_recent = in_lookback_window(
        "start_time", timedelta(days=thresholds.efficacy_detail_days), as_of
    )
    first_minute_end = F.col("start_time") + interval(timedelta(minutes=1))
    run_metrics = runs_with_high_cpu.filter(~F.col("is_killed") & is_recent).select(
        *RUN_KEY,
        *RUN_ORDER,
        own_completion_pct().alias("completion_pct"),
        percent("scored_updates", "updates").alias("coverage_pct"),
        F.size("high_cpu").cast("bigint").alias("high_cpu_updates"),
        _count_high_cpu(
            lambda update: update["refreshed_at"] <= first_minute_end
        ).alias("first_minute"),
        duration_ms("start_time", F.array_max("high_cpu.refreshed_at")).alias(
            "time_to_critical_ms"
        ),
    )
    with_prior = scan(
        run_metrics,
        ["server"],
        RUN_ORDER,
        prior=previous_non_null(F.struct("time_to_critical_ms")),
        recency=recency(),
    )
    delta = F.col("time_to_critical_ms") - F.col("prior.time_to_critical_ms")
    return with_prior.withColumn("delta_vs_prior_ms", delta).drop(
        "prior", "start_log_id"
    )


def high_cpu_positions(
    runs: DataFrame, updates: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the positions of the highest-CPU statistics in each server's latest run with workload data.

    A top-ten statistic is flagged ``deprioritized`` only if the run was ordered by workload and still
    processed it in the second half. With any other sort order, half of them would be late by chance.
    """
    output_columns = ["log_id", *STATISTIC_NAME_COLUMNS, "cpu_ms"]
    runs_with_workload = with_totals(
        runs, updates, "last_position", "scored_updates"
    ).filter("scored_updates > 0")
    latest_runs = first_per_group(
        runs_with_workload, ["server"], latest_runs_first()
    ).select(
        *RUN_KEY,
        "last_position",
        F.col("sort_order").eqNullSafe(WORKLOAD_ORDER).alias("workload_order"),
    )
    latest_runs = materialize(latest_runs)
    scored_updates = skew_join(
        prefilter_by_keys(updates.filter("scored"), latest_runs, RUN_KEY),
        latest_runs,
        RUN_KEY,
    )
    ranked = top_n(
        scored_updates, ["server"], _cpu_desc_order(), thresholds.top_n, "workload_rank"
    )
    is_late_high_cpu = (F.col("workload_rank") <= HIGH_CPU_UPDATES) & (
        quartile("position") > 2
    )
    return ranked.select(
        "server",
        "workload_rank",
        "run_label",
        *output_columns,
        "position",
        quartile("position").alias("quartile"),
        "workload_order",
        is_true(F.col("workload_order") & is_late_high_cpu).alias("deprioritized"),
    )


def priority_inflection(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare metrics BEFORE and AFTER the first switch to workload ordering, for servers that switched."""
    ordered_runs = runs.filter(F.col("sort_order").isNotNull()).select(
        *RUN_KEY,
        F.struct(*RUN_ORDER, "run_label").alias("run"),
        (F.col("sort_order") == WORKLOAD_ORDER).alias("by_workload"),
        own_completion_pct().alias("completion_pct"),
    )
    ordered_runs = materialize(ordered_runs)
    first_non_workload_runs = (
        ordered_runs.filter("NOT by_workload")
        .groupBy("server")
        .agg(F.min("run").alias("first_other"))
    )
    switches = (
        skew_join(
            ordered_runs.filter("by_workload"), first_non_workload_runs, ["server"]
        )
        .filter(F.col("run") > F.col("first_other"))
        .groupBy("server")
        .agg(F.min("run").alias("switch"))
    )
    return (
        skew_join(with_high_cpu_updates(ordered_runs, updates), switches, ["server"])
        .groupBy(
            "server",
            F.when(F.col("run") < F.col("switch"), "BEFORE")
            .otherwise("AFTER")
            .alias("period"),
            F.col("switch.run_label").alias("switch_run"),
            F.col("switch.start_time").alias("switched_at"),
        )
        .agg(
            F.count("*").alias("runs"),
            coverage_pct().alias("coverage_pct"),
            mean_update_ms().alias("avg_update_ms"),
            _first_quartile_pct().alias("first_quartile_pct"),
            F.avg("completion_pct").alias("avg_completion_pct"),
        )
    )


def workload_priority_effect(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify the effectiveness of workload ordering for each server that uses it.

    Only the priority pass counts as evidence. Parallel workers number their positions independently,
    so the effect can't be confirmed when all of a server's workload-ordered runs are parallel.
    """
    server_totals = (
        with_pass_totals(runs.filter(F.col("sort_order") == WORKLOAD_ORDER), updates)
        .groupBy("server")
        .agg(
            F.count("*").alias("runs"),
            F.count_if("is_parallel").alias("parallel_runs"),
            F.count_if(F.col("enrichment_skipped") > 0).alias("skipped_runs"),
            F.sum("priority_updates").alias("priority_updates"),
            F.sum("scored_updates").alias("scored_updates"),
        )
    )
    is_unscored = F.col("scored_updates") == 0
    scores_expected = (F.col("priority_updates") > 0) | (F.col("skipped_runs") > 0)
    verdict = first_matching_label(
        {
            "QS_NOT_EFFECTIVE": is_unscored & scores_expected,
            "NO_EVIDENCE": is_unscored,
            "QS_PARALLEL_UNRELIABLE": F.col("parallel_runs") == F.col("runs"),
        },
        "EFFECTIVE",
    )
    return server_totals.withColumn("verdict", verdict)


def mop_up_effectiveness(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize the mop-up pass for each finished run that had it enabled.

    Mop-up updates with an empty priority pass mean that no statistic qualified for the priority pass.
    """
    mop_up_runs = runs.filter(~F.col("is_killed") & (F.col("mop_up_pass") == "Y"))
    unused_ms = F.try_multiply("time_limit", F.lit(1000)) - F.col("duration_ms")
    has_mop_up_updates = F.col("mop_up_updates") > 0
    has_time_for_mop_up = (F.col("stop_reason") == "COMPLETED") & (
        unused_ms >= MOP_UP_MIN_MS
    )
    return with_pass_totals(mop_up_runs, updates).select(
        *RUN_KEY,
        "mop_up_updates",
        "priority_updates",
        "mop_up_ms",
        "missing_page_count",
        unused_ms.alias("unused_ms"),
        (has_mop_up_updates & (F.col("priority_updates") == 0)).alias(
            "priority_pass_empty"
        ),
        is_true(~has_mop_up_updates & has_time_for_mop_up).alias("ineffective"),
    )
