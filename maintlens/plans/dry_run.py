"""Dry-run plans for each job's next maintenance window. No commands are executed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import first_matching_label, is_true, or_zero, sum_if
from maintlens.operators.budget import first_fit
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import (
    OrderedGroups,
    row_number,
    scan,
    preceding_sum,
    running_sum,
)
from maintlens.plans.ordering import most_urgent_first, urgency
from maintlens.plans.sampling import update_command
from maintlens.sources.store import Publication, write_tables
from maintlens.workspace import materialize

PLAN = "plan"
JOB_SUMMARY = "job_summary"
INVALID_JOBS = "invalid_jobs"
MOP_UP = "mop_up"

MOP_UP_MIN_SECONDS = 60


def _budget_ms() -> Column:
    return (F.col("budget_seconds") * 1000).alias("budget_ms")


def plan_jobs(qualified_stats: DataFrame) -> DataFrame:
    """Rank each job's qualified statistics and schedule them within its time budget and batch limit.

    The input must include costs and sample rates. A statistic whose estimated cost exceeds the remaining
    budget is DEFERRED, and the job continues with cheaper ones. PLANNED rows get a sequence number,
    an expected start offset within the maintenance window and a command.
    """
    has_drift_priority = (F.col("filtered_mode") == "PRIORITY") & (
        F.col("reason") == "FILTERED_DRIFT"
    )
    candidates = qualified_stats.select(
        "job_id",
        "stat_id",
        "reason",
        "cost_ms",
        "batch_limit",
        _budget_ms(),
        update_command().alias("command"),
        is_true(F.col("critical_first") & F.col("is_critical")).alias("goes_first"),
        is_true(has_drift_priority).alias("goes_second"),
        *urgency("sort_order", F.col("workload_score")),
    )
    ranked = OrderedGroups.of(
        candidates,
        ["job_id"],
        [F.desc("goes_first"), F.desc("goes_second"), *most_urgent_first()],
    )
    allocated = first_fit(ranked, "cost_ms", "budget_ms").scan(
        priority=row_number(),
        planned_before=preceding_sum(F.col("fits").cast("int")),
        used_ms=preceding_sum(F.when(F.col("fits"), F.col("cost_ms"))),
    )
    batch_is_full = is_true(F.col("planned_before") >= F.col("batch_limit"))
    is_planned = F.col("fits") & ~batch_is_full
    return allocated.rows.select(
        "job_id",
        "stat_id",
        "priority",
        "cost_ms",
        first_matching_label(
            {"BATCH_LIMIT": batch_is_full, "PLANNED": is_planned}, "DEFERRED"
        ).alias("decision"),
        F.when(is_planned, F.col("planned_before") + 1).alias("sequence_num"),
        F.when(is_planned, F.col("used_ms")).alias("start_offset_ms"),
        "reason",
        F.when(is_planned, F.col("command")).alias("command"),
    )


def summarize_plan(jobs: DataFrame, plan: DataFrame) -> DataFrame:
    """Summarize each valid job with its counts of found, planned and remaining statistics and its stop reason."""
    is_planned = F.col("decision") == "PLANNED"
    counts = plan.groupBy("job_id").agg(
        F.count("*").alias("found"),
        F.count_if(is_planned).alias("planned"),
        F.count_if(~is_planned).alias("remaining"),
        sum_if(is_planned, "cost_ms").alias("planned_ms"),
        F.bool_or(F.col("decision") == "BATCH_LIMIT").alias("batch_is_full"),
    )
    stop_reason = first_matching_label(
        {
            "NO_QUALIFYING_STATS": F.col("found").isNull(),
            "BATCH_LIMIT": F.col("batch_is_full"),
            "TIME_LIMIT": F.col("remaining") > 0,
        },
        "COMPLETED",
    )
    return (
        jobs.filter("valid")
        .join(counts, "job_id", "left")
        .select(
            "job_id",
            "server",
            "job_name",
            *[
                or_zero(name).alias(name)
                for name in ("found", "planned", "remaining", "planned_ms")
            ],
            _budget_ms(),
            stop_reason.alias("stop_reason"),
        )
    )


def publish_plan(
    jobs: DataFrame, plan: DataFrame, output_dir: str, mop_up: DataFrame | None = None
) -> DataFrame:
    """Publish the plan, optional mop-up queue, job summaries and invalid jobs. Return the stored plan."""
    spark = jobs.sparkSession
    invalid_jobs = jobs.filter("NOT valid").select(
        "job_id", "server", "job_name", "invalid_options"
    )
    tables = {PLAN: plan, INVALID_JOBS: invalid_jobs} | (
        {} if mop_up is None else {MOP_UP: mop_up}
    )
    with Publication(spark, output_dir).new_edition() as version_dir:
        stored_plan = write_tables(spark, version_dir, tables)[PLAN]
        write_tables(
            spark, version_dir, {JOB_SUMMARY: summarize_plan(jobs, stored_plan)}
        )
    return stored_plan


def plan_mop_up(
    scope: DataFrame,
    qualifies: Column,
    min_seconds: int = MOP_UP_MIN_SECONDS,
    precedence: Column | None = None,
) -> DataFrame:
    """Queue the remaining modified statistics for jobs whose priority pass leaves at least ``min_seconds``.

    A priority pass completes if and only if its count and total cost are within the job's limits,
    so it doesn't have to be planned here. The queue is sorted by ``precedence``, if given, then by
    modification count, both descending. ``scope`` must include sample rates to build the commands for
    entries that fit the budget.
    """
    eligible = scope.withColumn("qualifies", qualifies).filter(
        "qualifies OR modification_counter > 0"
    )
    base_cols = [
        "job_id",
        "stat_id",
        "qualifies",
        "modification_counter",
        "cost_ms",
        "batch_limit",
        _budget_ms(),
    ]
    extra_cols = [
        update_command().alias("command"),
        F.lit(0 if precedence is None else precedence).alias("precedence"),
    ]
    candidates = materialize(eligible.select(*base_cols, *extra_cols))
    over_batch_limit = (F.col("found") > 0) & (F.col("found") > F.col("batch_limit"))
    remaining_budgets = (
        candidates.groupBy("job_id", "batch_limit", "budget_ms")
        .agg(
            F.count_if("qualifies").alias("found"),
            sum_if("qualifies", "cost_ms").alias("used_ms"),
        )
        .withColumn("left_ms", F.col("budget_ms") - F.col("used_ms"))
        .filter(~is_true(over_batch_limit | (F.col("left_ms") < min_seconds * 1000)))
        .select("job_id", "left_ms")
    )
    queued = scan(
        skew_join(candidates.filter("NOT qualifies"), remaining_budgets, ["job_id"]),
        ["job_id"],
        [F.desc("precedence"), F.desc("modification_counter"), "stat_id"],
        position=row_number(),
        cumulative_ms=running_sum("cost_ms"),
    )
    in_budget = ~is_true(F.col("cumulative_ms") > F.col("left_ms"))
    output_cols = [
        "job_id",
        "stat_id",
        "position",
        "cost_ms",
        "cumulative_ms",
        "left_ms",
    ]
    return queued.select(
        *output_cols,
        in_budget.alias("fits"),
        F.when(in_budget, F.col("command")).alias("command"),
    )
