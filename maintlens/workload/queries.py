"""Workload reports over a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from maintlens.log.updates import parse_updates
from maintlens.sources.tables import DEFAULT_AS_OF, read_table, read_tables
from maintlens.workload import forced_plans, scores
from maintlens.workload.scores import DEFAULT_SELECTION, PlanSelection


def table_workload_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    selection: PlanSelection = DEFAULT_SELECTION,
) -> DataFrame:
    """Score each table on all eleven workload metrics, using the top recent plans that reference it."""
    plans, runtime = read_tables(spark, data_dir, "query_plans", "plan_runtime")
    return scores.compute_table_scores(plans, runtime, as_of, selection=selection).drop(
        "total"
    )


def workload_score_cache(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    metric: str = "CPU",
    selection: PlanSelection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return each statistic's workload score: the cached score from the log if fresh, otherwise the live score."""
    catalog, log, plans, runtime = read_tables(
        spark, data_dir, "stat_catalog", "command_log", "query_plans", "plan_runtime"
    )
    live_scores = scores.compute_table_scores(
        plans, runtime, as_of, [metric], selection
    )
    return scores.resolve_cached_scores(
        catalog, parse_updates(log), live_scores, as_of, metric, selection.recent_hours
    )


def forced_plan_failure_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new failures of manually forced plans, attributed to the run in which they occurred."""
    return forced_plans.failure_delta(
        read_table(spark, data_dir, "forced_plan_snapshots")
    )


def forced_plans_on_updated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forced plans that reference tables whose statistics were updated."""
    plans, log = read_tables(spark, data_dir, "query_plans", "command_log")
    return forced_plans.join_updated_tables(plans, parse_updates(log))
