"""Per-server maintenance configuration: versions, parameter changes, suboptimal settings and unused features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maintlens.diagnostics.efficacy import WORKLOAD_ORDER
from maintlens.diagnostics.health import warning_codes
from maintlens.functions.basics import is_true, matching_labels, lookup
from maintlens.functions.text import entries, fits, parse_lowercase_list
from maintlens.functions.versions import (
    FULL_PARAMETER_LOGGING_VERSION,
    IDLE_TIME_AND_PASS_LOGGING_VERSION,
    version_at_least,
    version_key,
)
from maintlens.log.runs import PARAMETERS, RUN_ORDER, run_order
from maintlens.names import RUN_KEY, STATISTIC_NAME_COLUMNS, schema_and_object
from maintlens.operators.groups import with_group_totals
from maintlens.operators.joins import prefilter_by_keys, skew_join
from maintlens.operators.ordered import previous_non_null, with_row_number, scan
from maintlens.workspace import materialize

SHORT_TIME_LIMIT_SECONDS = 1800
HIGH_MODIFICATION_THRESHOLD = 100_000

PARAMETER_ADVICE = {
    "FLAT_THRESHOLD": "Switch TieredThresholds on: one threshold can't suit small and huge tables alike.",
    "HIGH_THRESHOLD": "Lower ModificationThreshold: smaller tables change completely before they reach it.",
    "NO_TIME_LIMIT": "Set a TimeLimit, so that a slow night stops cleanly before business hours.",
    "SHORT_TIME_LIMIT": "Raise the TimeLimit: the run is cut off before it gets far.",
    "WORKLOAD_ORDER_WITHOUT_METRIC": "Give QueryStore a metric: without one every statistic scores 0.",
    "METRIC_WITHOUT_WORKLOAD_ORDER": "Sort by QUERY_STORE or turn QueryStore off: the scores go unused.",
    "UNCAPPED_FULL_SCAN": "Set FirstTimeFullScanCapRows: one first full scan of a huge table can eat the window.",
    "ENDLESS_LOCK_WAIT": "Set a LockTimeout: one blocked update otherwise stalls the whole run.",
}


def filter_fully_logged_runs(runs: DataFrame) -> DataFrame:
    """Keep runs whose version logs all parameters. Only for these does a missing parameter mean it was unset."""
    return runs.filter(version_at_least("version", FULL_PARAMETER_LOGGING_VERSION))


def version_history(runs: DataFrame) -> DataFrame:
    """Return each server's versions with first and last seen times, ranked numerically across the fleet."""
    versions = materialize(
        runs.filter(F.col("version").isNotNull())
        .groupBy("server", "version")
        .agg(
            F.count("*").alias("runs"),
            F.min("start_time").alias("first_seen"),
            F.max(run_order()).alias("latest"),
        )
        .withColumn("key", version_key("version"))
    )
    version_ranks = with_row_number(
        versions.select("key").distinct(), [], [F.desc("key")], "fleet_rank"
    )
    # Each server has one row per version regardless of its run count, so a plain window is safe from skew.
    is_current = F.col("latest") == F.max("latest").over(Window.partitionBy("server"))
    return skew_join(
        versions.withColumn("is_current", is_current), version_ranks, ["key"]
    ).select(
        "server",
        "version",
        "runs",
        "first_seen",
        F.col("latest.start_time").alias("last_seen"),
        "is_current",
        "fleet_rank",
        version_at_least("version", FULL_PARAMETER_LOGGING_VERSION).alias(
            "logs_all_parameters"
        ),
        version_at_least("version", IDLE_TIME_AND_PASS_LOGGING_VERSION).alias(
            "measures_idle"
        ),
    )


def parameter_change_history(runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per parameter whose logged text changed since the server's previous run, with ``extra_cols``."""
    runs_with_previous = scan(
        filter_fully_logged_runs(runs).select(
            *RUN_KEY, *RUN_ORDER, "parameters", *extra_cols
        ),
        ["server"],
        RUN_ORDER,
        previous=previous_non_null(F.struct("run_label", "parameters")),
    )
    zipped_parameters = F.arrays_zip(
        F.lit(list(PARAMETERS.values())).alias("parameter"),
        F.col("previous.parameters").alias("old_value"),
        F.col("parameters").alias("new_value"),
    )
    changes = (
        runs_with_previous.filter(F.col("previous.parameters") != F.col("parameters"))
        .select("*", F.inline(zipped_parameters))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            *RUN_KEY,
            "parameter",
            F.col("start_time").alias("changed_at"),
            F.col("previous.run_label").alias("previous_run"),
            "old_value",
            "new_value",
            *extra_cols,
        )
    )
    changes_with_totals = with_group_totals(
        changes, ["server"], server_changes=F.count("*")
    )
    return changes_with_totals.select(
        *changes_with_totals.drop(*extra_cols).columns, *extra_cols
    )


def unused_features(runs: DataFrame) -> DataFrame:
    """Return the features that none of a server's runs used.

    Continuing after integrity errors is only suggested for servers that have had such an error.
    """

    def any_true(condition: Column) -> Column:
        return F.bool_or(is_true(condition))

    has_corruption = (F.col("stop_reason") == "IO_CORRUPTION") | F.array_contains(
        warning_codes(), "IO_CORRUPTION"
    )
    unused_conditions = {
        "QueryStore": ~any_true(F.col("query_store") != "OFF"),
        "MopUpPass": ~any_true(F.col("mop_up_pass") == "Y"),
        "StatsInParallel": ~any_true(F.col("is_parallel")),
        "CriticalTables": ~any_true(F.size(entries("critical_tables")) > 0),
        "FirstTimeFullScanCapRows": ~any_true(F.col("first_time_cap_rows").isNotNull()),
        "AbortOnIntegrityError": ~any_true(F.col("abort_on_integrity_error") == 0)
        & any_true(has_corruption),
    }
    return (
        filter_fully_logged_runs(runs)
        .groupBy("server")
        .agg(
            matching_labels(unused_conditions).alias("features"),
            F.count("*").alias("runs_checked"),
        )
        .select("server", F.explode("features").alias("feature"), "runs_checked")
    )


def suboptimal_parameters(runs: DataFrame) -> DataFrame:
    """Return one row per server and violated parameter rule, with the run count, a latest-run flag and advice."""
    has_metric = is_true(F.col("query_store") != "OFF")
    uses_workload_order = F.col("sort_order").eqNullSafe(WORKLOAD_ORDER)
    hit_time_limit = F.col("stop_reason") == "TIME_LIMIT"
    rules = {
        "FLAT_THRESHOLD": F.col("tiered_thresholds") == 0,
        "HIGH_THRESHOLD": F.col("modification_threshold")
        >= HIGH_MODIFICATION_THRESHOLD,
        "NO_TIME_LIMIT": F.col("time_limit").isNull(),
        "SHORT_TIME_LIMIT": hit_time_limit
        & (F.col("time_limit") <= SHORT_TIME_LIMIT_SECONDS),
        "WORKLOAD_ORDER_WITHOUT_METRIC": uses_workload_order & ~has_metric,
        "METRIC_WITHOUT_WORKLOAD_ORDER": has_metric & ~uses_workload_order,
        "UNCAPPED_FULL_SCAN": (F.col("statistics_sample") == 100)
        & F.col("first_time_cap_rows").isNull(),
        "ENDLESS_LOCK_WAIT": F.col("lock_timeout") == -1,
    }
    rule_aggregates = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(is_violated).alias("runs"),
            F.max(F.when(is_violated, run_order())).alias("latest"),
        )
        for rule, is_violated in rules.items()
    ]
    server_summaries = (
        filter_fully_logged_runs(runs)
        .groupBy("server")
        .agg(
            F.count("*").alias("runs_checked"),
            F.max(run_order()).alias("latest_checked"),
            F.array(*rule_aggregates).alias("tallies"),
        )
    )
    return (
        server_summaries.select("*", F.inline("tallies"))
        .filter(F.col("runs") > 0)
        .select(
            "server",
            "rule",
            "runs",
            "runs_checked",
            F.col("latest.start_time").alias("last_seen"),
            (F.col("latest") == F.col("latest_checked")).alias("in_latest_run"),
            lookup("rule", PARAMETER_ADVICE).alias("advice"),
        )
    )


def critical_table_coverage(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize matching updates per server and critical-table pattern.

    A pattern with no matches is a silent misconfiguration. Updates are matched only against their own run's patterns.
    """
    run_patterns = materialize(
        runs.filter(F.col("critical_tables").isNotNull()).select(
            *RUN_KEY,
            F.explode(parse_lowercase_list("critical_tables")).alias("pattern"),
        )
    )
    matches = (
        skew_join(
            prefilter_by_keys(updates, run_patterns, ["server"]), run_patterns, RUN_KEY
        )
        .filter(fits(schema_and_object(), "pattern"))
        .groupBy("server", "pattern")
        .agg(
            F.count("*").alias("matched_updates"),
            F.count_distinct(F.struct(*STATISTIC_NAME_COLUMNS)).alias(
                "matched_statistics"
            ),
            F.count_distinct("run_label").alias("covered_runs"),
            F.avg("position").alias("avg_position"),
        )
    )
    return (
        run_patterns.groupBy("server", "pattern")
        .agg(F.count("*").alias("runs"))
        .join(matches, ["server", "pattern"], "left")
        .fillna(0, ["matched_updates", "matched_statistics", "covered_runs"])
        .withColumn("no_match", F.col("matched_updates") == 0)
    )
