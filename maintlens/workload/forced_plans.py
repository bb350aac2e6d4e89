"""Reports on forced plans, which can fail to apply after a statistics update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.log.updates import update_order
from maintlens.names import RUN_KEY, TABLE, lowercase_names
from maintlens.operators.joins import skew_join
from maintlens.workload.references import extract_referenced_tables

MANUAL_FORCING = 1


def failure_delta(snapshots: DataFrame) -> DataFrame:
    """Count new failures of manually forced plans between the BEFORE and AFTER snapshots, per run and database.

    Plans with no baseline are excluded, as are negative deltas, so a counter reset cannot offset another
    plan's increase. Older engines support only manual forcing and report a null forcing type.
    """
    is_before = F.col("phase") == "BEFORE"
    is_after = F.col("phase") == "AFTER"
    failure_count = F.col("failure_count")
    plan_deltas = (
        lowercase_names(
            snapshots.filter(
                F.col("forcing_type").isNull()
                | (F.col("forcing_type") == MANUAL_FORCING)
            )
        )
        .groupBy(*RUN_KEY, "database_name", "plan_id")
        .agg(
            (
                F.max(F.when(is_after, failure_count))
                - F.max(F.when(is_before, failure_count))
            ).alias("rise"),
            F.min(F.when(is_after, F.col("failure_reason"))).alias("failure_reason"),
        )
        .filter(F.col("rise") > 0)
    )
    largest_delta_first = F.struct(-F.col("rise"), "plan_id")
    return plan_deltas.groupBy(*RUN_KEY, "database_name").agg(
        F.sum("rise").alias("failure_delta"),
        F.count("*").alias("plans"),
        F.min_by("plan_id", largest_delta_first).alias("worst_plan_id"),
        F.min_by("failure_reason", largest_delta_first).alias("failure_reason"),
    )


def join_updated_tables(plans: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each forced plan to its tables with updated statistics, including the last run to update each."""
    references = plans.filter("is_forced").select(
        "plan_id", "server", F.inline(extract_referenced_tables("plan_xml"))
    )
    updated_tables = (
        updates.filter("succeeded")
        .groupBy(*TABLE)
        .agg(
            F.count("*").alias("updates"),
            F.max("start_time").alias("last_updated_at"),
            F.max_by("run_label", update_order()).alias("last_run_label"),
        )
    )
    return skew_join(references, updated_tables, TABLE).select(
        "plan_id", *updated_tables.columns
    )
