"""Publish the fleet-wide diagnostic as an envelope: thirteen numbered result sets in one table of JSON rows.

The envelope is partitioned by ``set_id``, and its other columns are ``server``, ``set_name``, ``row_num``
and ``row_data``. Marker rows let consumers distinguish missing data from a clean result: a server without runs
gets one in every set, and a server with too little history to compare query CPU gets one in ``QSCorrelation``.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maintlens.diagnostics import (
    advisories,
    configuration,
    costs,
    dashboard,
    efficacy,
    failures,
    findings,
    health,
    query_impact,
)
from maintlens.diagnostics.run_reports import run_detail
from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.functions.basics import ColumnOrName, first_matching_label, or_zero
from maintlens.log.parsed import ParsedLog, RawLog
from maintlens.names import STATISTIC_NAME_COLUMNS
from maintlens.operators.groups import union_all
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import with_row_number
from maintlens.result_sets import SET_IDS
from maintlens.sources.store import Publication
from maintlens.workspace import run_concurrently, materialize, shared

MANAGEMENT_SETS = ("Dashboard", "Recommendations")

ENVELOPE = "envelope"
ENVELOPE_SCHEMA = (
    "server string, set_name string, row_num bigint, row_data string, set_id int"
)

NO_RUNS_MARKER = "NO_COMMANDLOG_DATA"
NO_CORRELATION_MESSAGE = "[NO DATA] No statistic has query CPU logged in two runs. Order by workload to collect it."


@dataclass(frozen=True)
class DiagnosticOptions:
    """Options that control the scope of a diagnostic."""

    days_back: int = field(default=30, metadata={"meaning": "days of log to diagnose"})
    expert_mode: bool = field(
        default=True,
        metadata={"meaning": "all sets, not only dashboard and recommendations"},
    )
    with_advisories: bool = field(
        default=False, metadata={"meaning": "run the advisory checks as well"}
    )
    custom_grading: bool = field(
        default=False, metadata={"meaning": "apply each server's overrides and weights"}
    )
    unregistered: bool = field(
        default=False, metadata={"meaning": "include servers that only the log knows"}
    )


DEFAULT_DIAGNOSTIC_OPTIONS = DiagnosticOptions()
FULL_DIAGNOSTIC_OPTIONS = DiagnosticOptions(
    with_advisories=True, custom_grading=True, unregistered=True
)


def _get_result_set_builders(
    log: ParsedLog,
    servers: DataFrame,
    as_of: datetime,
    options: DiagnosticOptions,
    thresholds: Thresholds,
) -> dict[str, Callable[[], DataFrame]]:
    """Map result set names to builders that include ``row_num``. The obfuscation map keeps its ID but stays empty."""
    runs, updates = log.runs, log.updates
    get_run_metrics = shared(lambda: health.compute_run_metrics(runs, updates))
    efficacy_runs = runs.select(*efficacy.EFFICACY_RUN_COLUMNS, "totals")
    get_runs_with_high_cpu = shared(
        lambda: efficacy.with_high_cpu_updates(efficacy_runs, updates)
    )
    get_totals = shared(lambda: costs.statistic_totals(updates))

    def number_by_rank(df: DataFrame, rank_column: str) -> DataFrame:
        return df.withColumn("row_num", F.col(rank_column))

    def number_small_set(df: DataFrame, *sort_order: ColumnOrName) -> DataFrame:
        # Each server has at most one row per category or week, so a plain window has no skew risk.
        return df.withColumn(
            "row_num",
            F.row_number().over(Window.partitionBy("server").orderBy(*sort_order)),
        )

    def number_large_set(df: DataFrame, *sort_order: ColumnOrName) -> DataFrame:
        return with_row_number(df, ["server"], sort_order, "row_num")

    def build_dashboard() -> DataFrame:
        if options.custom_grading:
            grades = dashboard.management_dashboard(
                servers, get_run_metrics(), thresholds
            )
            return number_small_set(
                grades, F.col("category") != "OVERALL", F.desc("weight_pct"), "category"
            )
        return number_small_set(
            dashboard.executive_dashboard(get_run_metrics(), thresholds),
            F.desc("weight"),
            "category",
        )

    def build_recommendations() -> DataFrame:
        # Outside expert mode the totals are read only once, so they aren't worth materializing.
        check_suites = [
            findings.HealthChecks(
                log, as_of, thresholds, get_totals() if options.expert_mode else None
            )
        ]
        if options.with_advisories:
            check_suites.append(advisories.AdvisoryChecks(log, as_of, thresholds))
        return number_small_set(
            union_all(suite.findings() for suite in check_suites),
            "severity_rank",
            "category",
        )

    def build_top_tables() -> DataFrame:
        tables = costs.top_tables(updates, thresholds, get_totals())
        return number_by_rank(
            tables.withColumn("total_duration_sec", F.col("total_ms") / 1000),
            "cost_rank",
        )

    def build_parameter_history() -> DataFrame:
        changes = configuration.parameter_change_history(runs, "tiered_thresholds")
        return number_large_set(changes, F.desc("changed_at"), "run_label", "parameter")

    def build_cpu_correlation() -> DataFrame:
        # Sorting reads its input twice, so materialize it to avoid recomputing the aggregation.
        correlation = materialize(query_impact.cpu_correlation(runs, updates))
        return number_large_set(
            correlation, F.desc("last_cpu_ms"), *STATISTIC_NAME_COLUMNS
        )

    return {
        "Dashboard": build_dashboard,
        "Recommendations": build_recommendations,
        "RunHealth": lambda: health.run_health_summary(get_run_metrics()).withColumn(
            "row_num", F.lit(1)
        ),
        "RunDetail": lambda: number_by_rank(run_detail(runs, updates), "recency"),
        "TopTables": build_top_tables,
        "FailingStats": lambda: number_by_rank(
            failures.failing_statistics(updates, thresholds), "fail_rank"
        ),
        "LongRunning": lambda: number_by_rank(
            costs.long_running_statistics(updates, thresholds, get_totals()),
            "slow_rank",
        ),
        "ParamHistory": build_parameter_history,
        "EfficacyTrend": lambda: number_small_set(
            efficacy.efficacy_weekly_trend(get_runs_with_high_cpu()),
            F.desc("week_start"),
        ),
        "EfficacyDetail": lambda: number_by_rank(
            efficacy.run_efficacy(get_runs_with_high_cpu(), as_of, thresholds),
            "recency",
        ),
        "HighCpuPositions": lambda: number_by_rank(
            efficacy.high_cpu_positions(runs, updates, thresholds), "workload_rank"
        ),
        "QSCorrelation": build_cpu_correlation,
    }


def _markers(servers: DataFrame, set_name: str, status: str, reason: str) -> DataFrame:
    marker = json.dumps(
        {"DataStatus": status, "Reason": reason, "ResultSetName": set_name}
    )
    return servers.select(
        "server", F.lit(1).alias("row_num"), F.lit(marker).alias("row_data")
    )


def _write_result_set(
    folder: str, name: str, build: Callable[[], DataFrame] | None, servers: DataFrame
) -> None:
    active_servers = servers.filter("has_runs").select("server")
    output_dfs = [
        _markers(servers.filter("NOT has_runs"), name, "UNAVAILABLE", NO_RUNS_MARKER)
    ]
    if build:
        result_df = build()
        active_df = skew_join(result_df, active_servers, ["server"], "left_semi")
        row_data = F.to_json(
            F.struct(*active_df.drop("server", "row_num").columns),
            {"ignoreNullFields": "false"},
        )
        output_dfs.append(
            active_df.select("server", "row_num", row_data.alias("row_data"))
        )
        if name == "QSCorrelation":
            unmatched_servers = active_servers.join(
                result_df.select("server").distinct(), "server", "left_anti"
            )
            output_dfs.append(
                _markers(
                    unmatched_servers,
                    name,
                    "INSUFFICIENT_HISTORY",
                    NO_CORRELATION_MESSAGE,
                )
            )
    envelope = union_all(output_dfs).select(
        "server",
        F.lit(name).alias("set_name"),
        F.col("row_num").cast("bigint"),
        "row_data",
    )
    envelope.write.parquet(f"{folder}/set_id={SET_IDS[name]}")


def read_envelope(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest envelope published to ``output_dir``."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(
        f"{Publication(spark, output_dir).current()}/{ENVELOPE}"
    )


def is_no_data_marker() -> Column:
    """Return a predicate that matches the envelope's missing-data marker rows."""
    return F.col("row_data").startswith('{"DataStatus":')


def summarize_envelope(
    envelope: DataFrame, servers: DataFrame, set_names: list[str]
) -> DataFrame:
    """Return the data row count, status and missing-data reason per registered server and result set."""
    reason = F.when(is_no_data_marker(), F.get_json_object("row_data", "$.Reason"))
    counts = envelope.groupBy("server", "set_id").agg(
        F.count_if(~is_no_data_marker()).alias("data_rows"),
        F.bool_or(reason == NO_RUNS_MARKER).alias("no_runs"),
    )
    expected_sets = servers.select(
        "server",
        F.explode(F.lit([SET_IDS[name] for name in set_names])).alias("set_id"),
    )
    status = first_matching_label(
        {"UNAVAILABLE": F.col("no_runs"), "AVAILABLE": F.col("data_rows") > 0}, "EMPTY"
    )
    return expected_sets.join(counts, ["server", "set_id"], "left").select(
        "server",
        "set_id",
        F.element_at(F.lit(list(SET_IDS)), F.col("set_id")).alias("set_name"),
        or_zero("data_rows").alias("data_rows"),
        status.alias("data_status"),
        F.when(F.col("no_runs"), NO_RUNS_MARKER).alias("reason"),
    )


def publish_diagnostic(
    log: RawLog | ParsedLog,
    servers: DataFrame,
    output_dir: str,
    as_of: datetime,
    options: DiagnosticOptions = DEFAULT_DIAGNOSTIC_OPTIONS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Replace the published envelope using a log of the last ``days_back`` days, and return its summary."""
    if options.days_back < 2 * thresholds.throughput_days:
        raise ValueError(
            f"days_back is {options.days_back}, but comparing two windows of {thresholds.throughput_days} days "
            f"needs at least {2 * thresholds.throughput_days}."
        )
    spark = servers.sparkSession
    set_names = list(SET_IDS if options.expert_mode else MANAGEMENT_SETS)
    parsed_log = log.parsed(advisories.UPDATE_COLUMNS)
    active_servers = parsed_log.runs.select(
        "server", F.lit(True).alias("has_runs")
    ).distinct()
    target_servers = servers.select("server").join(
        active_servers, "server", "full" if options.unregistered else "left"
    )
    target_servers = materialize(target_servers.fillna(False))

    builders = _get_result_set_builders(parsed_log, servers, as_of, options, thresholds)
    with Publication(spark, output_dir).new_edition() as version_dir:
        envelope_dir = f"{version_dir}/{ENVELOPE}"
        run_concurrently(
            spark,
            [
                partial(
                    _write_result_set,
                    envelope_dir,
                    name,
                    builders.get(name),
                    target_servers,
                )
                for name in set_names
            ],
        )
    return summarize_envelope(
        spark.read.schema(ENVELOPE_SCHEMA).parquet(envelope_dir),
        target_servers,
        set_names,
    )
