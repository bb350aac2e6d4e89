"""Diagnostic reports and jobs over a data directory. Jobs write to ``output_dir``, or to scratch space by default.

Where ``days_back`` is optional, None selects the entire log.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from maintlens.diagnostics import (
    advisories,
    concurrency,
    configuration,
    costs,
    dashboard,
    efficacy,
    envelope,
    failures,
    health,
    history,
    query_impact,
    recommended,
    run_reports,
)
from maintlens.diagnostics.findings import UPDATE_COLUMNS, HealthChecks
from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.log.parsed import open_log
from maintlens.sources.store import Publication
from maintlens.sources.tables import DEFAULT_AS_OF, read_table
from maintlens.workspace import new_scratch_path


def server_diagnostic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    contents: envelope.DiagnosticOptions = envelope.DEFAULT_DIAGNOSTIC_OPTIONS,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    log_dir: str | None = None,
) -> DataFrame:
    """Publish all result sets for every server as one envelope of JSON rows, and return their row counts.

    The log is read from ``data_dir`` unless ``log_dir`` specifies another directory or typed tables (``loaded:FOLDER``).
    """
    output_dir = output_dir or new_scratch_path(spark, "diagnostic")
    log = open_log(spark, log_dir or data_dir, as_of, contents.days_back)
    servers = read_table(spark, data_dir, "fleet_servers")
    return envelope.publish_diagnostic(
        log, servers, output_dir, as_of, contents, limits
    )


def diagnostic_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    days_back: int | None = None,
) -> DataFrame:
    """Run the health checks on every server and publish the findings with evidence and recommendations."""
    log = open_log(spark, data_dir, as_of, days_back).parsed(UPDATE_COLUMNS)
    findings = HealthChecks(log, as_of, limits).findings()
    publication = Publication(spark, output_dir or new_scratch_path(spark, "findings"))
    return publication.publish(
        {"findings": findings.sortWithinPartitions("server", "severity_rank")}
    )["findings"]


def advisory_findings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    days_back: int | None = None,
) -> DataFrame:
    """Run the advisory checks: sampling, overhead, churn, contention, trends and workload notes."""
    log = open_log(spark, data_dir, as_of, days_back).parsed(advisories.UPDATE_COLUMNS)
    return advisories.AdvisoryChecks(log, as_of, limits).findings()


def recommended_config(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    days_back: int | None = None,
) -> DataFrame:
    """Build one ready-to-run configuration per server from its findings."""
    log = open_log(spark, data_dir, as_of, days_back).parsed(recommended.UPDATE_COLUMNS)
    return recommended.recommended_config(HealthChecks(log, as_of, limits))


def health_history_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days_ago: Sequence[int] = (14, 0, 0),
) -> DataFrame:
    """Append new runs to the health history, with one capture for each entry of ``days_ago``.

    The default runs a backfill as of two weeks ago, today's capture, and an idempotent rerun.
    """
    table = history.history_table(
        spark, output_dir or new_scratch_path(spark, "health-history")
    )
    capture_times = [as_of - timedelta(days=days) for days in days_ago]
    history.capture_history(
        read_table(spark, data_dir, "command_log"), table, *capture_times
    )
    return table.read()


def run_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gradable run's health score, grade and score change from the server's previous gradable run."""
    log = open_log(spark, data_dir)
    return history.run_score_trend(
        history.score_runs(log.runs, log.updates).filter("is_gradable")
    )


def executive_dashboard(
    spark: SparkSession,
    data_dir: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
) -> DataFrame:
    """Grade every server A to F for completion, reliability, speed, workload focus and overall."""
    log = open_log(spark, data_dir, as_of, days_back)
    return dashboard.executive_dashboard(
        health.compute_run_metrics(log.runs, log.updates), limits
    )


def management_dashboard(
    spark: SparkSession,
    data_dir: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
) -> DataFrame:
    """Return grades with plain-language headlines, applying per-server overrides and weights."""
    servers = read_table(spark, data_dir, "fleet_servers")
    log = open_log(spark, data_dir, as_of, days_back)
    return dashboard.management_dashboard(
        servers, health.compute_run_metrics(log.runs, log.updates), limits
    )


def run_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its duration, settings and update totals."""
    log = open_log(spark, data_dir)
    return run_reports.run_detail(log.runs, log.updates)


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished run's status (SUCCESS, WARNING or ERROR) and message, for alerting."""
    return run_reports.run_outcomes(open_log(spark, data_dir).runs)


def run_overhead(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Split each run's duration into update time, measured idle time and unattributed overhead."""
    log = open_log(spark, data_dir)
    return run_reports.run_overhead(log.runs, log.updates, limits)


def open_run_progress(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the progress, current statistic and estimated remaining time of each active run."""
    log = open_log(spark, data_dir)
    return run_reports.open_run_progress(log.runs, log.updates, as_of)


def open_updates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify updates without an end time as running or abandoned."""
    log = open_log(spark, data_dir)
    return run_reports.open_updates(log.runs, log.updates, as_of)


def worker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping parallel runs that shared a queue."""
    return concurrency.worker_groups(open_log(spark, data_dir).runs)


def run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's completion percentage, using group completion for parallel workers."""
    return concurrency.run_completion(open_log(spark, data_dir).runs)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of runs that were active concurrently on the same server."""
    return concurrency.overlapping_runs(open_log(spark, data_dir).runs)


def run_health_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
) -> DataFrame:
    """Aggregate run counts, killed runs, completion and workload coverage per server."""
    log = open_log(spark, data_dir, as_of, days_back)
    return health.run_health_summary(health.compute_run_metrics(log.runs, log.updates))


def weekly_health_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
) -> DataFrame:
    """Report each server's run count, killed runs, processed statistics and backlog, week over week."""
    return health.weekly_health_trend(open_log(spark, data_dir, as_of, days_back).runs)


def stop_reason_shares(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Break down each server's runs by stop reason, flagging time limit exhaustion and recurring safety stops."""
    return health.stop_reason_shares(open_log(spark, data_dir).runs, limits)


def recurring_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warning codes that recur across a server's runs."""
    return health.recurring_warnings(open_log(spark, data_dir).runs)


def degrading_throughput(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each server's seconds per statistic between the latest time window and the preceding one."""
    return health.degrading_throughput(open_log(spark, data_dir).runs, as_of, limits)


def silent_noop_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that reported normal completion but processed nothing."""
    log = open_log(spark, data_dir)
    return health.silent_noop_runs(log.runs, log.updates)


def stale_backlog(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check whether each server leaves qualifying statistics unprocessed across consecutive runs."""
    return health.stale_backlog(open_log(spark, data_dir).runs, limits)


def perpetually_skipped(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank the statistics left in the queue by all of a server's latest finished runs."""
    log = open_log(spark, data_dir)
    return health.rank_always_skipped_statistics(log.runs, log.remainders, limits)


def top_tables(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the tables that consume the most maintenance time on each server."""
    return costs.top_tables(open_log(spark, data_dir).updates, limits)


def long_running_statistics(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the statistics with the highest average update duration above the long-running threshold."""
    return costs.long_running_statistics(open_log(spark, data_dir).updates, limits)


def heap_time_share(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the share of each server's maintenance time spent on heaps."""
    return costs.heap_time_share(open_log(spark, data_dir).updates, limits)


def sample_rate_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistics whose sample rate has decreased across updates."""
    return costs.sample_rate_degradation(
        open_log(spark, data_dir).stored_updates(costs.SAMPLING_COLUMNS)
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate update duration percentiles per server and for the fleet."""
    return costs.duration_percentiles(open_log(spark, data_dir).outcomes)


def maintained_statistics_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of refreshed statistics and tables per day, per week and overall."""
    return costs.maintained_statistics_estimate(open_log(spark, data_dir).outcomes)


def failing_statistics(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the statistics that fail most often on each server, with their latest error."""
    return failures.failing_statistics(open_log(spark, data_dir).outcomes, limits)


def failure_streaks(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the longest streak of consecutive failed updates in each run."""
    log = open_log(spark, data_dir)
    return failures.failure_streaks(log.runs, log.updates, limits)


def lock_timeout_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables whose updates most often hit the configured lock timeout."""
    log = open_log(spark, data_dir)
    return failures.lock_timeout_contention(log.runs, log.updates)


def failure_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a server's failures cluster on one error, hour of the day or table."""
    return failures.failure_clustering(open_log(spark, data_dir).outcomes)


def efficacy_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
) -> DataFrame:
    """Report weekly trends in coverage and in how early high-CPU statistics are processed."""
    log = open_log(spark, data_dir, as_of, days_back)
    runs = efficacy.with_high_cpu_updates(
        log.runs, log.stored_updates(efficacy.HIGH_CPU_COLUMNS)
    )
    return efficacy.efficacy_weekly_trend(runs)


def efficacy_run_detail(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report how early each recent run refreshed its highest-workload statistics."""
    log = open_log(spark, data_dir)
    runs = efficacy.with_high_cpu_updates(
        log.runs, log.stored_updates(efficacy.HIGH_CPU_COLUMNS)
    )
    return efficacy.run_efficacy(runs, as_of, limits).drop("start_time", "recency")


def high_cpu_positions(
    spark: SparkSession, data_dir: str, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the processing positions of the highest-workload statistics in each server's latest run."""
    log = open_log(spark, data_dir)
    return efficacy.high_cpu_positions(
        log.runs, log.stored_updates(efficacy.HIGH_CPU_COLUMNS), limits
    )


def priority_inflection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each server switched to workload ordering, and compare results before and after."""
    log = open_log(spark, data_dir)
    return efficacy.priority_inflection(
        log.runs, log.stored_updates(efficacy.HIGH_CPU_COLUMNS)
    )


def workload_priority_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether workload ordering has any effect where it is enabled."""
    log = open_log(spark, data_dir)
    return efficacy.workload_priority_effect(log.runs, log.updates)


def mop_up_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the mop-up pass's contribution to each run."""
    log = open_log(spark, data_dir)
    return efficacy.mop_up_effectiveness(log.runs, log.updates)


def cpu_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each statistic's query CPU, memory grant and spills between its first and latest updates."""
    log = open_log(spark, data_dir)
    return query_impact.cpu_correlation(log.runs, log.updates)


def cpu_trend_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered server's query CPU trend, or the reason it is unavailable."""
    servers = read_table(spark, data_dir, "fleet_servers")
    log = open_log(spark, data_dir)
    return query_impact.cpu_trend_status(servers, log.runs, log.updates)


def workload_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each server's query CPU is in its top statistics."""
    return query_impact.workload_concentration(open_log(spark, data_dir).updates)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the maintenance tool versions each server ran, and when."""
    return configuration.version_history(open_log(spark, data_dir).runs)


def parameter_change_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
) -> DataFrame:
    """List parameter changes between consecutive runs on each server."""
    return configuration.parameter_change_history(
        open_log(spark, data_dir, as_of, days_back).runs
    )


def unused_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features that each server has never used."""
    return configuration.unused_features(open_log(spark, data_dir).runs)


def suboptimal_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suboptimal parameter settings per server, with their frequency and a recommendation."""
    return configuration.suboptimal_parameters(open_log(spark, data_dir).runs)


def critical_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether critical-table patterns have matches, and how early the matching statistics are processed."""
    log = open_log(spark, data_dir)
    return configuration.critical_table_coverage(log.runs, log.updates)
