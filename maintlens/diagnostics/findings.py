"""Run health checks and aggregate their hits into one finding per server and category."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maintlens.diagnostics import (
    concurrency,
    configuration,
    costs,
    efficacy,
    failures,
    health,
)
from maintlens.diagnostics.catalog import (
    HEALTH_CHECKS,
    PROCEDURE,
    SEVERITY_RANKS,
    Check,
)
from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.functions.basics import ColumnOrName, to_column, lookup
from maintlens.functions.text import format_template
from maintlens.functions.timing import epoch_us
from maintlens.log.parsed import ParsedLog
from maintlens.names import STATISTIC_KEY
from maintlens.operators.groups import union_all
from maintlens.workspace import run_concurrently

# Update columns required by the health checks.
UPDATE_COLUMNS = [
    *STATISTIC_KEY,
    "log_id",
    "start_time",
    "duration_ms",
    "failed",
    "error_number",
    "error_message",
    "run_label",
    "scored",
    "position",
    "from_mop_up",
    "qualify_reason",
    "page_count",
    "sample_percent",
]

TABLE_NAME_TEMPLATE = "{database_name}.{schema_name}.{object_name}"
STATISTIC_NAME_TEMPLATE = TABLE_NAME_TEMPLATE + ".{statistics_name}"


def sql_text(value: ColumnOrName) -> Column:
    """Escape and quote a value as a T-SQL string literal for an example call."""
    return F.concat(F.lit("N'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))


def hits(
    df: DataFrame,
    category: str | Column,
    evidence: Column,
    *,
    count: ColumnOrName | None = None,
    weight: ColumnOrName | None = None,
    severity: Column | None = None,
    arguments: Column | None = None,
) -> DataFrame:
    """Convert a check's rows to the common hit schema. Each row counts once unless ``count`` is given.

    The hit with the highest ``weight`` provides the finding's evidence. ``severity`` and ``arguments``
    override the catalog defaults with data-dependent values.
    """
    example = F.struct(
        (F.lit(0) if weight is None else to_column(weight))
        .cast("double")
        .alias("weight"),
        evidence.alias("evidence"),
        F.lit(severity).cast("string").alias("severity"),
        F.lit(arguments).cast("string").alias("arguments"),
    )
    hit_count = F.lit(1) if count is None else to_column(count)
    return df.select(
        "server",
        F.lit(category).alias("category"),
        hit_count.cast("bigint").alias("hits"),
        example.alias("example"),
    )


def run_checks(
    spark: SparkSession,
    checks: Iterable[Callable[[], DataFrame]],
    catalog: Mapping[str, Check],
) -> DataFrame:
    """Run checks concurrently and aggregate their hits into one finding per server and category."""
    catalog_entries = [
        (
            F.lit(category),
            F.struct(
                *[
                    F.lit(text).alias(field_name)
                    for field_name, text in check._asdict().items()
                ]
            ),
        )
        for category, check in catalog.items()
    ]
    severity = F.coalesce("example.severity", "check.severity")
    arguments = F.coalesce("example.arguments", "check.arguments")
    return (
        union_all(run_concurrently(spark, checks))
        .groupBy("server", "category")
        .agg(F.sum("hits").alias("hits"), F.max("example").alias("example"))
        .withColumn("check", F.create_map(*chain(*catalog_entries))[F.col("category")])
        .select(
            "server",
            "category",
            severity.alias("severity"),
            lookup(severity, SEVERITY_RANKS).alias("severity_rank"),
            "hits",
            "check.finding",
            "example.evidence",
            "check.recommendation",
            F.concat(F.lit(f"EXECUTE {PROCEDURE} "), arguments, F.lit(";")).alias(
                "example_call"
            ),
        )
    )


class HealthChecks:
    """Health checks with fixed rules. Each check method returns the hits for one or two categories."""

    def __init__(
        self,
        log: ParsedLog,
        as_of: datetime,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        statistic_totals: DataFrame | None = None,
    ):
        self.runs = log.runs
        self.updates = log.updates
        self.remainders = log.remainders
        self.as_of = as_of
        self.limits = thresholds
        self.statistic_totals = statistic_totals

    def findings(self, *checks: Callable[[], DataFrame]) -> DataFrame:
        """Run the given checks, or all checks by default, and return their findings."""
        all_checks = (
            self.killed_runs,
            self.repeated_failures,
            self.stop_reasons,
            self.noops,
            self.throughput,
            self.slow_statistics,
            self.overlaps,
            self.skipped_statistics,
            self.empty_priority_passes,
            self.unmatched_patterns,
            self.backlog,
            self.workload_ordering,
            self.unused_features,
        )
        return run_checks(self.runs.sparkSession, checks or all_checks, HEALTH_CHECKS)

    def killed_runs(self) -> DataFrame:
        evidence = format_template("The latest is {run_label}, started at {start_time}")
        return hits(
            self.runs.filter("is_killed"),
            "KILLED_RUNS",
            evidence,
            weight=epoch_us("start_time"),
        )

    def repeated_failures(self) -> DataFrame:
        return hits(
            failures.failure_counts(self.updates, self.limits).filter("repeated"),
            "REPEATED_FAILURES",
            format_template(
                STATISTIC_NAME_TEMPLATE
                + " failed {fail_count} times, last with error {last_error_number}"
            ),
            weight="fail_count",
        )

    def stop_reasons(self) -> DataFrame:
        shares = health.stop_reason_shares(self.runs, self.limits)
        return hits(
            shares.filter("time_limit_exhausted OR recurring_safety_stop"),
            F.when(F.col("time_limit_exhausted"), "TIME_LIMIT_EXHAUSTION").otherwise(
                "RECURRING_SAFETY_STOP"
            ),
            format_template(
                "{stop_reason} stopped {runs} runs ({share_pct:1}%), the latest started at {last_seen}"
            ),
            count=F.when(F.col("time_limit_exhausted"), F.col("runs")).otherwise(1),
            weight="runs",
        )

    def noops(self) -> DataFrame:
        evidence = format_template(
            "The latest is {run_label}: found {stats_found}, left {stats_remaining}, took {duration_ms} ms, "
            "version {version}, parallel {is_parallel}"
        )
        noop_runs = health.silent_noop_runs(self.runs, self.updates)
        return hits(
            noop_runs, F.col("verdict"), evidence, weight=epoch_us("start_time")
        )

    def throughput(self) -> DataFrame:
        return hits(
            health.degrading_throughput(self.runs, self.as_of, self.limits).filter(
                "severity IS NOT NULL"
            ),
            "DEGRADING_THROUGHPUT",
            format_template(
                "{recent_sec_per_stat:1} s per statistic over {recent_runs} recent runs, "
                "against {prior_sec_per_stat:1} s over the {prior_runs} before"
            ),
            severity=F.col("severity"),
            arguments=F.when(F.col("advise_parallel"), "@StatsInParallel = N'Y'"),
        )

    def slow_statistics(self) -> DataFrame:
        threshold_argument = (
            f", @LongRunningThresholdMinutes = {self.limits.long_running_minutes:g}"
        )
        return hits(
            costs.slow_statistics(self.updates, self.limits, self.statistic_totals),
            "LONG_RUNNING_STATS",
            format_template(
                STATISTIC_NAME_TEMPLATE + " takes {minutes:1} minutes on average",
                minutes=F.col("mean_ms") / 60_000,
            ),
            weight="mean_ms",
            arguments=F.concat(
                F.lit("@Databases = "),
                sql_text("database_name"),
                F.lit(threshold_argument),
            ),
        )

    def overlaps(self) -> DataFrame:
        return hits(
            concurrency.unintended_overlaps(self.runs).filter("clashes > 0"),
            "OVERLAPPING_RUNS",
            format_template(
                "{run_label} started at {start_time} while {clashes} other run(s) were active"
            ),
            count="clashes",
            weight=epoch_us("start_time"),
        )

    def skipped_statistics(self) -> DataFrame:
        return hits(
            health.find_always_skipped_statistics(
                self.runs, self.remainders, self.limits
            ),
            "PERPETUALLY_SKIPPED",
            format_template(
                STATISTIC_NAME_TEMPLATE
                + " waits deepest, at places {min_depth} to {max_depth} of the queue"
            ),
            weight="summed_depth",
        )

    def empty_priority_passes(self) -> DataFrame:
        return hits(
            efficacy.mop_up_effectiveness(self.runs, self.updates).filter(
                "priority_pass_empty"
            ),
            "PRIORITY_PASS_EMPTY",
            format_template(
                "All {mop_up_updates} updates of {run_label} came from the mop-up pass"
            ),
            weight="mop_up_updates",
        )

    def unmatched_patterns(self) -> DataFrame:
        return hits(
            configuration.critical_table_coverage(self.runs, self.updates).filter(
                "no_match"
            ),
            "CRITICAL_TABLES_NO_MATCH",
            format_template("{pattern} matched nothing in {runs} run(s)"),
            weight="runs",
        )

    def backlog(self) -> DataFrame:
        return hits(
            health.stale_backlog(self.runs, self.limits).filter(
                F.col("verdict") == "STALE_BACKLOG"
            ),
            "STALE_BACKLOG",
            format_template(
                "The last {current_streak} runs left work, the latest {latest_remaining} statistics"
            ),
        )

    def workload_ordering(self) -> DataFrame:
        effects = efficacy.workload_priority_effect(self.runs, self.updates)
        return hits(
            effects.filter(
                F.col("verdict").isin("QS_NOT_EFFECTIVE", "QS_PARALLEL_UNRELIABLE")
            ),
            F.col("verdict"),
            format_template(
                "{scored_updates} of {priority_updates} priority updates in {runs} runs had workload data"
            ),
        )

    def unused_features(self) -> DataFrame:
        features_by_server = (
            configuration.unused_features(self.runs)
            .groupBy("server", "runs_checked")
            .agg(F.sort_array(F.collect_list("feature")).alias("features"))
        )
        evidence = format_template(
            "Unused in {runs_checked} runs: {names}",
            names=F.array_join("features", ", "),
        )
        return hits(
            features_by_server, "UNUSED_FEATURES", evidence, count=F.size("features")
        )
