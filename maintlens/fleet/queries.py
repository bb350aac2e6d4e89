"""Fleet reports and exports over a data directory. Jobs write to ``output_dir``, or to a scratch path by default."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from maintlens.diagnostics.envelope import (
    FULL_DIAGNOSTIC_OPTIONS,
    DiagnosticOptions,
    read_envelope,
)
from maintlens.diagnostics.queries import server_diagnostic
from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.fleet import (
    answers,
    issues,
    json_report,
    own_diagnostic,
    scoreboard,
    status,
)
from maintlens.sources.store import Publication, exists
from maintlens.sources.tables import DEFAULT_AS_OF, read_table, table_path
from maintlens.workspace import materialize, new_scratch_path


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sweep_calls")


def _read_sweep_records(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the sweep records published by ``diagnostic_sweep``, or return None if the table doesn't exist."""
    path = table_path(data_dir, own_diagnostic.SWEEP_RECORDS)
    return spark.read.parquet(path) if exists(spark, path) else None


def _read_responses(
    spark: SparkSession, data_dir: str, set_names: Iterable[str]
) -> DataFrame:
    return answers.get_responses(
        _read_calls(spark, data_dir), set_names, _read_sweep_records(spark, data_dir)
    )


def fleet_sweep_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each server in each sweep as complete or failed, and publish the failure list."""
    return status.publish_status(
        _read_calls(spark, data_dir),
        output_dir or new_scratch_path(spark, "sweep-status"),
    )


def fleet_json_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sweep's consolidated JSON report, then read back and summarize the documents."""
    output_dir = output_dir or new_scratch_path(spark, "fleet-json")
    return json_report.publish_json(
        _read_calls(spark, data_dir), output_dir, _read_sweep_records(spark, data_dir)
    )


def diagnostic_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    sweep_id: int = 1,
    contents: DiagnosticOptions = FULL_DIAGNOSTIC_OPTIONS,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Diagnose every server from its log, publish the results as a sweep, and rank the servers worst first.

    The published edition contains all rows of every result set and can be used as the data directory for the
    other fleet reports and exports.
    """
    diagnostic_dir = new_scratch_path(spark, "diagnostic")
    server_diagnostic(spark, data_dir, diagnostic_dir, as_of, contents, limits)
    envelope = read_envelope(spark, diagnostic_dir)
    tables = {
        "sweep_calls.parquet": own_diagnostic.as_calls(envelope, sweep_id, as_of),
        f"{own_diagnostic.SWEEP_RECORDS}.parquet": own_diagnostic.as_records(
            envelope, sweep_id
        ),
    }
    calls, long_rows = (
        Publication(spark, output_dir or new_scratch_path(spark, "sweep"))
        .publish(tables)
        .values()
    )
    return scoreboard.scoreboard(
        answers.get_responses(calls, ["Dashboard", "Recommendations"], long_rows)
    )


def result_set_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unnamed result table by its columns and mark it as used, replaced or unmatched."""
    return answers.get_table_routing(_read_calls(spark, data_dir))


def cross_server_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect version skew and inconsistent time limits across the servers in each sweep."""
    return issues.cross_server_findings(_read_responses(spark, data_dir, ["RunDetail"]))


def fleet_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's merged list of per-server and cross-server findings."""
    return issues.all_findings(
        materialize(_read_responses(spark, data_dir, issues.FINDING_SETS))
    )


def fleet_sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sweep with completed and failed server counts and finding counts by severity."""
    responses = materialize(_read_responses(spark, data_dir, issues.FINDING_SETS))
    return issues.sweep_summary(
        status.server_counts(_read_calls(spark, data_dir)), responses
    )


def fleet_top_issues(
    spark: SparkSession, data_dir: str, count: int = issues.DEFAULT_TOP_ISSUES
) -> DataFrame:
    """Return each sweep's most frequent issues at its highest severity, with totals by severity."""
    return issues.top_issues(
        materialize(_read_responses(spark, data_dir, issues.FINDING_SETS)), count
    )


def fleet_grouped_findings(
    spark: SparkSession,
    data_dir: str,
    evidence_lines: int = issues.DEFAULT_EVIDENCE_LINES,
) -> DataFrame:
    """Group matching findings across servers into single issues with consolidated evidence."""
    return issues.grouped_findings(
        _read_responses(spark, data_dir, ["Recommendations"]), evidence_lines
    )


def fleet_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each sweep's servers from worst to best."""
    return scoreboard.scoreboard(
        _read_responses(spark, data_dir, ["Dashboard", "Recommendations"])
    )


def fleet_detail_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's per-server detail sections as name/value rows."""
    return scoreboard.detail_sections(
        _read_responses(spark, data_dir, scoreboard.SECTION_ROW_LIMITS)
    )


def dashboard_regrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each server's grade overrides and custom weights to the collected dashboards."""
    servers = read_table(spark, data_dir, "fleet_servers")
    return scoreboard.regraded_dashboards(
        _read_responses(spark, data_dir, ["Dashboard"]), servers
    )


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server's overall health score in each assessment with its previous score."""
    return scoreboard.score_trend(_read_responses(spark, data_dir, ["Dashboard"]))
