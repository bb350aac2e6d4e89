"""Score tables by the workload of the recent query plans that reference them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import first_matching_label, or_zero
from maintlens.functions.timing import in_lookback_window
from maintlens.log.updates import update_order
from maintlens.names import DATABASE_KEY, STATISTIC_KEY, TABLE, lowercase_names
from maintlens.operators.groups import top_n
from maintlens.operators.joins import skew_join
from maintlens.workload.references import extract_referenced_tables

# Metrics computed as the sum of a runtime column.
SUMMED_METRICS = {
    "CPU": "cpu_ms",
    "DURATION": "duration_ms",
    "READS": "logical_reads",
    "PHYSICAL_READS": "physical_reads",
    "EXECUTIONS": "executions",
    "MEMORY_GRANT": "memory_grant_kb",
    "TEMPDB_SPILLS": "tempdb_pages",
}
# Metrics that sum wait time by category. WAITS covers the categories that statistics can influence
# (buffer latch, buffer I/O, memory, other disk I/O); WAIT_CPU covers CPU waits.
WAIT_METRICS = {"WAITS": (5, 6, 17, 21), "WAIT_CPU": (1,)}
# Per-execution averages, mapped to their base metric.
AVERAGED_METRICS = {"AVG_CPU": "CPU", "AVG_MEMORY": "MEMORY_GRANT"}

METRICS = (*SUMMED_METRICS, *WAIT_METRICS, *AVERAGED_METRICS)


@dataclass(frozen=True)
class PlanSelection:
    """Criteria for selecting representative plans. ``top_plans`` is per database and metric; None means no limit."""

    recent_hours: int = 168
    min_executions: int = 100
    top_plans: int | None = 500


DEFAULT_SELECTION = PlanSelection()


def _sum_wait_ms(categories: Sequence[int]) -> Column:
    matching_waits = F.filter(
        "waits", lambda wait: wait["wait_category"].isin(*categories)
    )
    return F.aggregate(
        matching_waits,
        F.lit(0).cast("bigint"),
        lambda total, wait: total + or_zero(wait["wait_ms"]),
    )


def _aggregate_plan_metrics(
    runtime: DataFrame,
    as_of: datetime,
    metrics: Sequence[str],
    selection: PlanSelection,
) -> DataFrame:
    """Return an array of metrics for each plan with enough recent executions.

    Each entry holds a total and, for averaged metrics, a divisor.
    """
    metric_exprs = {
        **{metric: F.col(name) for metric, name in SUMMED_METRICS.items()},
        **{
            metric: _sum_wait_ms(categories)
            for metric, categories in WAIT_METRICS.items()
            if metric in metrics
        },
    }
    totals = (
        runtime.filter(
            in_lookback_window(
                "last_execution_time", timedelta(hours=selection.recent_hours), as_of
            )
        )
        .groupBy("plan_id")
        .agg(
            *[
                or_zero(F.sum(expr)).alias(metric)
                for metric, expr in metric_exprs.items()
            ]
        )
        .filter(F.col("EXECUTIONS") >= selection.min_executions)
    )
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(AVERAGED_METRICS.get(metric, metric)).alias("total"),
            F.when(F.lit(metric in AVERAGED_METRICS), F.col("EXECUTIONS")).alias(
                "divisor"
            ),
        )
        for metric in metrics
    ]
    return totals.select("plan_id", F.array(*metric_structs).alias("metrics"))


def _metric_value(total: Column, divisor: Column) -> Column:
    return F.try_divide(total, F.coalesce(divisor, F.lit(1)))


def compute_table_scores(
    plans: DataFrame,
    runtime: DataFrame,
    as_of: datetime,
    metrics: Sequence[str] = METRICS,
    selection: PlanSelection = DEFAULT_SELECTION,
    server_metrics: DataFrame | None = None,
) -> DataFrame:
    """Compute ``plan_count``, the exact ``total`` and the ``score`` of the selected plans per table and metric.

    Plans are ranked on runtime metrics alone. XML is parsed only for plans in the top N for at least one metric,
    and only once per plan. ``server_metrics`` restricts the computation to the given (server, metric) pairs.
    """
    candidates = (
        lowercase_names(plans.select("plan_id", *DATABASE_KEY))
        .join(_aggregate_plan_metrics(runtime, as_of, metrics, selection), "plan_id")
        .select("plan_id", *DATABASE_KEY, F.inline("metrics"))
    )
    if server_metrics is not None:
        candidates = skew_join(
            candidates, server_metrics.distinct(), ["server", "metric"], "left_semi"
        )
    if selection.top_plans is not None:
        order_by = [_metric_value(F.col("total"), F.col("divisor")).desc(), "plan_id"]
        candidates = top_n(
            candidates,
            [*DATABASE_KEY, "metric"],
            order_by,
            selection.top_plans,
            "place",
        )
    selected_plans = candidates.groupBy("plan_id").agg(
        F.collect_list(F.struct("metric", "total", "divisor")).alias("metrics")
    )
    return (
        plans.join(selected_plans, "plan_id")
        .select("server", "metrics", F.inline(extract_referenced_tables("plan_xml")))
        .select(*TABLE, F.inline("metrics"))
        .groupBy(*TABLE, "metric")
        .agg(
            F.count("*").alias("plan_count"),
            F.sum("total").alias("total"),
            _metric_value(F.sum("total"), F.sum("divisor")).alias("score"),
        )
    )


def resolve_cached_scores(
    catalog: DataFrame,
    updates: DataFrame,
    live_scores: DataFrame,
    as_of: datetime,
    metric: str,
    ttl_hours: int,
) -> DataFrame:
    """Return each statistic's latest score logged within the TTL, falling back to its table's live score, then 0.

    Scores logged under a different metric are ignored because they use a different scale.
    """
    is_fresh = in_lookback_window("start_time", timedelta(hours=ttl_hours), as_of)
    cached_scores = (
        updates.filter(
            is_fresh
            & (F.col("workload_metric") == metric)
            & F.col("workload_score").isNotNull()
        )
        .groupBy(*STATISTIC_KEY)
        .agg(
            F.max_by(F.struct("log_id", "workload_score"), update_order()).alias("hit")
        )
    )
    integer_score = (
        F.round("score").cast("bigint")
        if metric in AVERAGED_METRICS
        else F.col("total")
    )
    table_scores = live_scores.filter(F.col("metric") == metric).select(
        *TABLE, integer_score.alias("live")
    )
    source = first_matching_label(
        {"CACHE": F.col("hit").isNotNull(), "LIVE": F.col("live").isNotNull()}, "NONE"
    )
    with_cached_scores = skew_join(
        lowercase_names(catalog), cached_scores, STATISTIC_KEY, "left"
    )
    return skew_join(with_cached_scores, table_scores, TABLE, "left").select(
        "stat_id",
        source.alias("source"),
        F.coalesce("hit.workload_score", "live", F.lit(0)).alias("score"),
        F.col("hit.log_id").alias("cache_log_id"),
    )
