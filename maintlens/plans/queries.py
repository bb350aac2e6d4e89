"""Planning reports and jobs for a data directory. Jobs write to ``output_dir``, which defaults to a scratch path."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maintlens.functions.timing import instant
from maintlens.log.updates import parse_updates, update_outcomes
from maintlens.plans import (
    dry_run,
    jobs,
    ordering,
    qualification,
    risks,
    sampling,
    scope,
    track_record,
)
from maintlens.plans.duration_model import (
    SIZE_COLUMNS,
    DurationModel,
    training_examples,
)
from maintlens.plans.planner import DEFAULT_RULES, Planner, PlanRules
from maintlens.sources.tables import DEFAULT_AS_OF, read_table, read_tables
from maintlens.workload.scores import DEFAULT_SELECTION, PlanSelection
from maintlens.workspace import materialize, new_scratch_path, stage


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.resolve_jobs(read_table(spark, data_dir, "maintenance_jobs"))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return update_outcomes(read_table(spark, data_dir, "command_log"))


def _statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.prepare_statistics(read_table(spark, data_dir, "stat_catalog"))


def _statistics_with_counters(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    updates = parse_updates(read_table(spark, data_dir, "command_log"))
    return track_record.with_effective_counters(
        _statistics(spark, data_dir), updates, as_of
    )


def _scope(
    spark: SparkSession, data_dir: str, selected_jobs: DataFrame, statistics: DataFrame
) -> DataFrame:
    requests = scope.expand_job_requests(
        materialize(selected_jobs), read_table(spark, data_dir, "stat_catalog")
    )
    return scope.candidate_scope(requests, statistics)


def _planner(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    selection: PlanSelection,
    rules: PlanRules,
) -> Planner:
    table_names = (
        "maintenance_jobs",
        "stat_catalog",
        "command_log",
        "query_plans",
        "plan_runtime",
    )
    return Planner(*read_tables(spark, data_dir, *table_names), as_of, selection, rules)


def maintenance_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    selection: PlanSelection = DEFAULT_SELECTION,
    rules: PlanRules = DEFAULT_RULES,
    with_mop_up: bool = False,
) -> DataFrame:
    """Plan every job's next run within its limits, and publish commands, summaries and invalid jobs."""
    planner = _planner(spark, data_dir, as_of, selection, rules)
    output_dir = output_dir or new_scratch_path(spark, "plan")
    mop_up = planner.mop_up() if with_mop_up else None
    return dry_run.publish_plan(planner.jobs, planner.plan(), output_dir, mop_up).drop(
        "reason", "command"
    )


def maintenance_plan_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    selection: PlanSelection = DEFAULT_SELECTION,
    rules: PlanRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize each valid job's next run: candidate, planned and remaining updates, and the stop reason."""
    planner = _planner(spark, data_dir, as_of, selection, rules)
    return dry_run.summarize_plan(planner.jobs, planner.plan())


def mop_up_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    min_seconds: int = dry_run.MOP_UP_MIN_SECONDS,
) -> DataFrame:
    """Plan updates for the remaining modified statistics in the time left after each job's priority pass."""
    updates = parse_updates(read_table(spark, data_dir, "command_log"))
    statistics = track_record.with_update_history(
        _statistics(spark, data_dir), updates, as_of
    )
    candidates = _scope(
        spark,
        data_dir,
        _jobs(spark, data_dir).filter("valid AND mop_up_pass = 'Y'"),
        statistics,
    )
    queue = dry_run.plan_mop_up(
        sampling.with_sample_rates(candidates),
        qualification.needs_update(as_of),
        min_seconds,
    )
    return queue.drop("command")


def job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every job and resolve its preset, overrides and stop time into effective settings."""
    return jobs.job_settings(_jobs(spark, data_dir))


def job_database_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each job's keywords, wildcards and exclusions against its server's databases."""
    return scope.select_databases(
        _jobs(spark, data_dir), read_table(spark, data_dir, "stat_catalog")
    )


def job_candidate_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics that pass each job's filters."""
    candidates = _scope(
        spark, data_dir, _jobs(spark, data_dir), _statistics(spark, data_dir)
    )
    return candidates.select("job_id", "stat_id", "source")


def effective_counters(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each statistic's modification count and hourly rate since its last logged update."""
    return _statistics_with_counters(spark, data_dir, as_of).select(
        "stat_id",
        "baseline_log_id",
        "logged_counter",
        "effective_counter",
        "modifications_per_hour",
    )


def candidate_qualification(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    selection: PlanSelection = DEFAULT_SELECTION,
    rules: PlanRules = DEFAULT_RULES,
) -> DataFrame:
    """Report which statistics in each job's scope need an update, and why."""
    qualified = _planner(spark, data_dir, as_of, selection, rules).qualified()
    return qualified.select(
        "job_id", "stat_id", "effective_counter", "workload_score", "reason"
    )


def tiered_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each statistic against a modification threshold based on five table-size tiers."""
    return qualification.tiered_thresholds(read_table(spark, data_dir, "stat_catalog"))


def candidate_rankings(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank each server's statistics, with one column per catalog-based sort order."""
    return ordering.rank_by_catalog_orders(
        _statistics_with_counters(spark, data_dir, as_of)
    )


def duration_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each statistic's next update duration as the longest of its last ten successful updates."""
    return track_record.duration_estimates(_outcomes(spark, data_dir))


def sample_rate_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample rate and matching rule for each statistic in each valid job's scope."""
    statistics = track_record.with_success_metrics(
        _statistics(spark, data_dir), _outcomes(spark, data_dir)
    )
    rates = sampling.with_sample_rates(
        _scope(spark, data_dir, _jobs(spark, data_dir).filter("valid"), statistics)
    )
    return rates.select("job_id", "stat_id", "is_critical", "rule", "rate")


def table_fanout_priority(
    spark: SparkSession, data_dir: str, threshold: int = jobs.DEFAULT_THRESHOLD
) -> DataFrame:
    """Rank each server's tables in the order that parallel workers should claim them."""
    candidates = _statistics(spark, data_dir).filter(
        F.col("modification_counter") >= threshold
    )
    return ordering.table_priorities(candidates, _outcomes(spark, data_dir))


def catalog_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the catalog features in each database that make statistics maintenance costly or misleading."""
    return risks.risk_flags(read_table(spark, data_dir, "stat_catalog"))


def duration_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = 7,
) -> DataFrame:
    """Fit an update duration model on table size and sample rate, and predict on the most recent, held-out days."""
    examples = training_examples(
        parse_updates(read_table(spark, data_dir, "command_log"))
    )
    is_held_out = F.col("start_time") >= instant(as_of - timedelta(days=held_out_days))
    examples = stage(
        examples.select(
            "log_id",
            "server",
            "duration_ms",
            *SIZE_COLUMNS,
            is_held_out.alias("is_held_out")
        ),
        "examples",
    )
    predictions = DurationModel.fit(examples.filter("NOT is_held_out")).predict(
        examples.filter("is_held_out")
    )
    return predictions.select(
        "log_id", "server", F.col("duration_ms").alias("actual_ms"), "predicted_ms"
    )
