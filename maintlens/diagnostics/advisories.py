"""Advisory checks that produce heuristic findings and informational notes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics import (
    configuration,
    costs,
    efficacy,
    failures,
    findings,
    health,
    query_impact,
    run_reports,
)
from maintlens.diagnostics.catalog import ADVISORY_CHECKS
from maintlens.diagnostics.findings import (
    STATISTIC_NAME_TEMPLATE,
    TABLE_NAME_TEMPLATE,
    hits,
    run_checks,
)
from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.functions.text import format_template
from maintlens.functions.timing import epoch_us
from maintlens.log.parsed import ParsedLog
from maintlens.operators.groups import first_per_group
from maintlens.workspace import shared

# Columns of the updates DataFrame that the advisory checks read.
UPDATE_COLUMNS = [
    *findings.UPDATE_COLUMNS,
    "end_time",
    "succeeded",
    "is_heap",
    *query_impact.MEASURES,
]

# A bucket with more than this percentage of a server's failures counts as a cluster.
CLUSTER_PCT = 50

# Minimum week-over-week drop in workload coverage to report, in percentage points.
COVERAGE_DROP_POINTS = 10


def _get_latest_week(weekly_metrics: DataFrame) -> DataFrame:
    return first_per_group(weekly_metrics, ["server"], [F.desc("week_start")])


class AdvisoryChecks:
    """Advisory checks on a parsed log. Each check method returns the hits for one or two categories."""

    def __init__(
        self,
        log: ParsedLog,
        as_of: datetime,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self.runs, self.updates = log.runs, log.updates
        self.as_of = as_of
        self.limits = thresholds
        self.runs_with_high_cpu = shared(
            lambda: efficacy.with_high_cpu_updates(log.runs, log.updates)
        )

    def findings(self) -> DataFrame:
        """Run all advisory checks and return findings with the same schema as the health check findings."""
        checks = (
            self.thinning_samples,
            self.poor_parameters,
            self.overhead,
            self.late_high_cpu_updates,
            self.mop_up_passes,
            self.lock_timeouts,
            self.parameter_changes,
            self.warning_codes,
            self.weekly_trend,
            self.top_tables,
            self.versions,
            self.time_to_critical,
            self.switch_to_workload_order,
            self.query_cpu_trend,
            self.concentration,
            self.failure_clusters,
            self.coverage_drift,
            self.parallel_opportunity,
            self.heaps,
            self.critical_tables,
        )
        return run_checks(self.runs.sparkSession, checks, ADVISORY_CHECKS)

    def thinning_samples(self) -> DataFrame:
        return hits(
            costs.sample_rate_degradation(self.updates).filter("critical"),
            "SAMPLE_RATE_DEGRADATION",
            format_template(
                STATISTIC_NAME_TEMPLATE
                + " fell from {first_pct}% to {last_pct}% over {updates} updates"
            ),
            weight=F.col("first_pct") - F.col("last_pct"),
        )

    def poor_parameters(self) -> DataFrame:
        return hits(
            configuration.suboptimal_parameters(self.runs).filter("in_latest_run"),
            "SUBOPTIMAL_PARAMETERS",
            format_template("{rule} in {runs} of {runs_checked} runs. {advice}"),
            weight="runs",
        )

    def overhead(self) -> DataFrame:
        idle_note = F.when(F.col("idle_measured"), "measured waits excluded").otherwise(
            "waits not yet measured"
        )
        return hits(
            run_reports.run_overhead(self.runs, self.updates, self.limits).filter(
                "excessive"
            ),
            "EXCESSIVE_OVERHEAD",
            format_template(
                "{overhead_pct:1}% of {run_label} is unattributed ({idle})",
                idle=idle_note,
            ),
            weight="overhead_pct",
        )

    def late_high_cpu_updates(self) -> DataFrame:
        return hits(
            efficacy.high_cpu_positions(self.runs, self.updates).filter(
                "deprioritized"
            ),
            "HIGH_IMPACT_STATS_DEPRIORITIZED",
            format_template(
                STATISTIC_NAME_TEMPLATE
                + " ranks {workload_rank} by CPU but came at position {position}"
            ),
            weight="cpu_ms",
        )

    def mop_up_passes(self) -> DataFrame:
        ineffective_evidence = format_template(
            "{run_label} ended with {unused_ms} ms of its time limit unused"
        )
        missing_count_evidence = format_template(
            "{missing_page_count} of the {mop_up_updates} mop-up updates of {run_label}"
        )
        return hits(
            efficacy.mop_up_effectiveness(self.runs, self.updates).filter(
                "ineffective OR missing_page_count > 0"
            ),
            F.when(F.col("ineffective"), "MOPUP_INEFFECTIVE").otherwise(
                "MOPUP_MISSING_PAGECOUNT"
            ),
            F.when(F.col("ineffective"), ineffective_evidence).otherwise(
                missing_count_evidence
            ),
            weight=F.when(F.col("ineffective"), F.col("unused_ms")).otherwise(
                F.col("missing_page_count")
            ),
        )

    def lock_timeouts(self) -> DataFrame:
        contended_tables = failures.contended_tables(self.runs, self.updates)
        return hits(
            contended_tables.filter(
                F.col("server_timeouts") >= self.limits.repeated_failures
            ),
            "LOCK_TIMEOUT_INEFFECTIVE",
            format_template(
                TABLE_NAME_TEMPLATE
                + " had {timeouts} of the server's {server_timeouts} timeouts"
            ),
            weight="timeouts",
        )

    def parameter_changes(self) -> DataFrame:
        has_high_churn = F.col("server_changes") >= self.limits.churn_changes
        return hits(
            configuration.parameter_change_history(self.runs),
            F.when(has_high_churn, "PARAMETER_CHURN").otherwise("PARAMETER_HISTORY"),
            format_template(
                "Most recently {parameter} went from {old_value} to {new_value} in {run_label}"
            ),
            weight=epoch_us("changed_at"),
        )

    def warning_codes(self) -> DataFrame:
        # Rank environmental codes above informational ones, then by descending frequency.
        weight = F.when(F.col("severity") == "WARNING", F.col("runs")).otherwise(
            -1 / F.col("runs")
        )
        return hits(
            health.recurring_warnings(self.runs),
            "RECURRING_RUNTIME_WARNING",
            format_template(
                "{code} in {runs} runs; it recurs on {fleet_servers} server(s)"
            ),
            weight=weight,
            severity=F.col("severity"),
        )

    def weekly_trend(self) -> DataFrame:
        return hits(
            _get_latest_week(health.weekly_health_trend(self.runs)).filter(
                "previous_week IS NOT NULL"
            ),
            "RUN_HEALTH_TREND",
            format_template(
                "Week of {week_start}: {runs} runs; kills changed by {killed_change}, "
                "statistics processed by {processed_change} and left over by {remaining_change}"
            ),
        )

    def top_tables(self) -> DataFrame:
        evidence = format_template(
            TABLE_NAME_TEMPLATE
            + " leads with {share_pct:1}% of the time, in {updates} updates"
        )
        return hits(
            costs.top_tables(self.updates, self.limits),
            "TOP_TABLES",
            evidence,
            weight=-F.col("cost_rank"),
        )

    def versions(self) -> DataFrame:
        evidence = format_template("Now on {version}, first seen at {first_seen}")
        return hits(
            configuration.version_history(self.runs),
            "VERSION_HISTORY",
            evidence,
            weight="is_current",
        )

    def time_to_critical(self) -> DataFrame:
        return hits(
            efficacy.run_efficacy(
                self.runs_with_high_cpu(), self.as_of, self.limits
            ).filter("high_cpu_updates > 0"),
            "QS_EFFICACY",
            format_template(
                "{first_minute} of {high_cpu_updates} were updated in the first minute of {run_label}"
            ),
            weight=epoch_us("start_time"),
        )

    def switch_to_workload_order(self) -> DataFrame:
        periods = (
            efficacy.priority_inflection(self.runs, self.updates)
            .groupBy("server", "switch_run")
            .pivot("period", ["BEFORE", "AFTER"])
            .max("first_quartile_pct")
        )
        evidence = format_template(
            "High-CPU updates in the first quartile: {BEFORE:1}% before {switch_run}, {AFTER:1}% since"
        )
        return hits(periods, "QS_INFLECTION", evidence)

    def query_cpu_trend(self) -> DataFrame:
        return hits(
            query_impact.cpu_trend_status(
                self.runs.select("server").distinct(), self.runs, self.updates
            ),
            "QS_PERFORMANCE_TREND",
            format_template(
                "{trend}: {improving} improving, {degrading} degrading, median change {median_change_pct:1}% "
                "[DataStatus: {data_status}; QSCpuRuns: {cpu_runs}; TrackedStats: {tracked_stats}]"
            ),
        )

    def concentration(self) -> DataFrame:
        return hits(
            query_impact.workload_concentration(self.updates),
            "WORKLOAD_CONCENTRATION",
            format_template(
                "{statistics_for_80_pct} of {statistics} statistics carry 80%, the top ten {top10_pct:1}%"
            ),
        )

    def failure_clusters(self) -> DataFrame:
        is_cluster = (F.col("share_pct") > CLUSTER_PCT) & (
            F.col("failures") >= self.limits.repeated_failures
        )
        return hits(
            failures.failure_clustering(self.updates).filter(is_cluster),
            "FAILURE_CLUSTERING",
            format_template(
                "{dimension} {bucket} accounts for {failures} failures ({share_pct:1}%)"
            ),
            weight="failures",
        )

    def coverage_drift(self) -> DataFrame:
        latest_week = _get_latest_week(
            efficacy.efficacy_weekly_trend(self.runs_with_high_cpu())
        )
        return hits(
            latest_week.filter(F.col("coverage_drift") <= -COVERAGE_DROP_POINTS),
            "QS_COVERAGE_DRIFT",
            format_template(
                "Coverage moved by {coverage_drift:1} points to {coverage_pct:1}% in the week of {week_start}"
            ),
        )

    def parallel_opportunity(self) -> DataFrame:
        return hits(
            health.stop_reason_shares(self.runs, self.limits).filter(
                "parallel_opportunity"
            ),
            "PARALLEL_OPPORTUNITY",
            format_template(
                "{runs} serial runs ({share_pct:1}% of all) were stopped by the time limit"
            ),
            count="runs",
        )

    def heaps(self) -> DataFrame:
        return hits(
            costs.heap_time_share(self.updates, self.limits).filter("over_budget"),
            "HEAP_TIME_BUDGET",
            format_template("{heap_tables} heap(s) take {heap_pct:1}% of the time"),
            count="heap_tables",
        )

    def critical_tables(self) -> DataFrame:
        return hits(
            configuration.critical_table_coverage(self.runs, self.updates).filter(
                "NOT no_match"
            ),
            "CRITICAL_TABLES_COVERAGE",
            format_template(
                "{pattern} was reached in {covered_runs} of {runs} runs, at position {avg_position:1} on average"
            ),
            weight="avg_position",
        )
