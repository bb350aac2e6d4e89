"""Build one recommended configuration per server from its findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics.catalog import PROCEDURE
from maintlens.diagnostics.configuration import filter_fully_logged_runs
from maintlens.diagnostics.findings import HealthChecks, sql_text
from maintlens.functions.basics import is_true
from maintlens.functions.versions import (
    RELIABLE_QUALIFICATION_VERSION,
    version_at_least,
)
from maintlens.log.runs import run_order
from maintlens.names import RUN_KEY
from maintlens.plans.jobs import DEFAULT_THRESHOLD

# Update columns required by the checks that recommendations are based on.
UPDATE_COLUMNS = [
    *RUN_KEY,
    "start_time",
    "duration_ms",
    "scored",
    "from_mop_up",
    "qualify_reason",
    "page_count",
]

_BASELINE_COLUMNS = [
    "run_label",
    "version",
    "databases",
    "sort_order",
    "query_store",
    "modification_threshold",
    "stats_in_parallel",
    "is_parallel",
]

_COMMENTS = {
    "conflict": "/* CONFLICT: more workers would clear the backlog, but fix the silent no-op runs first. */",
    "upgrade_first": f"/* CAVEAT: upgrade to {RELIABLE_QUALIFICATION_VERSION} or later before lowering the threshold. */",
}


def recommended_config(checks: HealthChecks) -> DataFrame:
    """Recommend settings based on each server's latest finished run, overriding only what its findings require.

    Critical findings take precedence over warnings: silent no-ops are caused by parallel queues, so they block
    enabling parallel mode. The most frequent time limit is used, to ignore the jitter from jobs
    that stop at a fixed wall-clock time.
    """
    baselines = (
        filter_fully_logged_runs(checks.runs.filter(~F.col("is_killed")))
        .groupBy("server", "time_limit")
        .agg(
            F.count("time_limit").alias("uses"),
            F.max(F.struct(run_order(), *_BASELINE_COLUMNS)).alias("latest"),
        )
        .groupBy("server")
        .agg(
            F.min_by("time_limit", F.struct(-F.col("uses"), "time_limit")).alias(
                "time_limit"
            ),
            F.max("latest").alias("latest"),
        )
        .select(
            "server", "time_limit", *[f"latest.{name}" for name in _BASELINE_COLUMNS]
        )
    )
    findings = checks.findings(
        checks.stop_reasons,
        checks.backlog,
        checks.noops,
        checks.workload_ordering,
        checks.empty_priority_passes,
    )
    categories = findings.groupBy("server").agg(
        F.collect_set("category").alias("categories")
    )

    def has_finding(category: str) -> Column:
        return is_true(F.array_contains("categories", category))

    def override_if(setting: str, condition: Column, value: Column | str) -> Column:
        return F.when(condition, value).otherwise(F.col(setting)).alias(setting)

    needs_workers = has_finding("TIME_LIMIT_EXHAUSTION") | has_finding("STALE_BACKLOG")
    has_conflict = (
        needs_workers & has_finding("SILENT_NOOP_RUN") & ~F.col("is_parallel")
    )
    can_tune = version_at_least("version", RELIABLE_QUALIFICATION_VERSION)
    halved_threshold = F.shiftright(
        F.coalesce("modification_threshold", F.lit(DEFAULT_THRESHOLD)), 1
    )
    settings = baselines.join(categories, "server", "left").select(
        "server",
        "run_label",
        "time_limit",
        override_if(
            "sort_order", has_finding("QS_NOT_EFFECTIVE"), "MODIFICATION_COUNTER"
        ),
        override_if("query_store", has_finding("QS_NOT_EFFECTIVE"), "OFF"),
        override_if(
            "modification_threshold",
            has_finding("PRIORITY_PASS_EMPTY") & can_tune,
            halved_threshold,
        ),
        override_if("stats_in_parallel", needs_workers & ~has_conflict, "Y"),
        has_conflict.alias("conflict"),
        (has_finding("PRIORITY_PASS_EMPTY") & ~can_tune).alias("upgrade_first"),
        "databases",
    )
    return settings.withColumn("call_text", _build_execute_statement()).drop(
        "databases"
    )


def _build_execute_statement() -> Column:
    parameters = {
        "Databases": sql_text("databases"),
        "TimeLimit": F.col("time_limit").cast("string"),
        "SortOrder": sql_text("sort_order"),
        "QueryStore": sql_text("query_store"),
        "ModificationThreshold": F.col("modification_threshold").cast("string"),
        "StatsInParallel": sql_text("stats_in_parallel"),
    }
    arguments = F.concat_ws(
        ", ",
        *[F.concat(F.lit(f"@{name} = "), value) for name, value in parameters.items()],
    )
    comments = [F.when(F.col(flag), comment) for flag, comment in _COMMENTS.items()]
    return F.concat_ws(
        "\n", *comments, F.concat(F.lit(f"EXECUTE {PROCEDURE} "), arguments, F.lit(";"))
    )
