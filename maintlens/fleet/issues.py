"""Sweep-level findings: cross-server differences, top issues and deduplicated findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics.catalog import SEVERITY_RANKS
from maintlens.fleet.answers import (
    RESPONSE_KEY,
    FINDING_COLUMN_TITLES,
    cell,
    findings,
    get_result_table,
)
from maintlens.functions.basics import lookup, or_zero, sum_if
from maintlens.functions.text import format_template
from maintlens.operators.groups import top_n, with_group_totals
from maintlens.operators.ordered import with_row_number
from maintlens.workspace import materialize

# Placeholder server name for cross-server findings. Real server names are lowercase, so it can't collide.
CROSS_SERVER = "CROSS-SERVER"

# Result sets required to build a sweep's findings.
FINDING_SETS = ("Recommendations", "RunDetail")

DEFAULT_TOP_ISSUES = 3
DEFAULT_EVIDENCE_LINES = 20

_ADVICE = {
    "VERSION_SKEW": "Bring all servers to one version of the maintenance procedure.",
    "PARAM_INCONSISTENCY": "Confirm that the time limits differ because the maintenance windows do.",
}
_TEXT_COLUMNS = ["category", "finding", "recommendation", "example_call"]
_ISSUE_KEY = ["sweep_id", "severity", *_TEXT_COLUMNS]


def severity_counts(severity: Column, count: Column) -> list[Column]:
    """Return ``critical``, ``warning`` and ``info`` aggregates that sum ``count`` by severity, ignoring case."""
    return [
        sum_if(F.upper(severity) == name, count).alias(name.lower())
        for name in SEVERITY_RANKS
    ]


def _concat_sorted(sort_key: Column, text: Column, separator: str) -> Column:
    ordered = F.sort_array(
        F.collect_list(F.struct(sort_key.alias("order"), text.alias("text")))
    )
    return F.array_join(ordered["text"], separator)


def _server_name_or_null() -> Column:
    """Return the server name, or null for whole-fleet sweeps, whose servers are too many to list and are counted."""
    return F.when(~F.col("whole_fleet"), F.col("server")).alias("named")


def _server_label() -> Column:
    return F.coalesce("named", format_template("{count} server(s)"))


def cross_server_findings(responses: DataFrame) -> DataFrame:
    """Find sweeps whose servers differ in the version or time limit of their latest run.

    The evidence lists each server's value. For whole-fleet sweeps it gives the server count per value instead;
    the RunDetail result set identifies the individual servers.
    """
    latest_run = F.get("run_detail.rows", 0)
    version = F.nullif(
        F.lower(cell(latest_run, "run_detail.lower_names", "Version")), F.lit("")
    )
    seconds = cell(latest_run, "run_detail.lower_names", "TimeLimit").try_cast("bigint")
    settings = F.create_map(
        F.lit("VERSION_SKEW"),
        F.struct(version.alias("shown"), F.lit(None).cast("bigint").alias("seconds")),
        F.lit("PARAM_INCONSISTENCY"),
        F.struct(
            F.concat(seconds.cast("string"), F.lit("s")).alias("shown"),
            seconds.alias("seconds"),
        ),
    )
    mismatches = (
        responses.withColumn("run_detail", get_result_table("RunDetail"))
        .select(
            "sweep_id",
            _server_name_or_null(),
            F.explode(settings).alias("category", "setting"),
        )
        .select("sweep_id", "named", "category", "setting.*")
        .filter(F.col("shown").isNotNull())
        .groupBy("sweep_id", "named", "category", "shown", "seconds")
        .count()
        .withColumn("server", _server_label())
        .groupBy("sweep_id", "category")
        .agg(
            F.sum("count").alias("servers"),
            F.count_distinct("shown").alias("distinct_values"),
            F.array_join(
                F.sort_array(F.collect_set("seconds")).cast("array<string>"), ", "
            ).alias("limits"),
            _concat_sorted(
                F.col("server"), format_template("{server}: {shown}"), ", "
            ).alias("evidence"),
        )
        .filter(F.col("distinct_values") > 1)
    )
    messages = {
        "VERSION_SKEW": format_template(
            "Version varies across {servers} servers ({distinct_values} distinct versions)"
        ),
        "PARAM_INCONSISTENCY": format_template(
            "TimeLimit varies across servers ({limits} seconds)"
        ),
    }
    return mismatches.select(
        "sweep_id",
        "category",
        lookup(
            "category", {"VERSION_SKEW": "WARNING", "PARAM_INCONSISTENCY": "INFO"}
        ).alias("severity"),
        "servers",
        "distinct_values",
        lookup("category", messages).alias("finding"),
        "evidence",
    )


def cross_server_entries(responses: DataFrame) -> DataFrame:
    """Return cross-server findings in the schema of per-server findings."""
    extra_columns = {
        "server": F.lit(CROSS_SERVER),
        "recommendation": lookup("category", _ADVICE),
        "example_call": F.lit(""),
    }
    return (
        cross_server_findings(responses)
        .withColumns(extra_columns)
        .select(*RESPONSE_KEY, *FINDING_COLUMN_TITLES)
    )


def all_findings(responses: DataFrame) -> DataFrame:
    """Union each sweep's per-server and cross-server findings, keeping duplicates."""
    return (
        findings(responses)
        .select(*RESPONSE_KEY, *FINDING_COLUMN_TITLES)
        .unionByName(cross_server_entries(responses))
    )


def sweep_summary(server_counts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per sweep with its server counts and finding counts by severity."""
    severity_totals = (
        all_findings(responses)
        .groupBy("sweep_id")
        .agg(*severity_counts(F.col("severity"), F.lit(1)))
    )
    return server_counts.join(severity_totals, "sweep_id", "left").fillna(0)


def top_issues(responses: DataFrame, count: int = DEFAULT_TOP_ISSUES) -> DataFrame:
    """Return each sweep's most frequent CRITICAL issues, falling back to WARNING issues if there are none."""
    issues = (
        all_findings(responses)
        .groupBy(
            "sweep_id",
            F.upper("severity").alias("severity"),
            F.lower("category").alias("category"),
            F.lower("finding").alias("finding"),
        )
        .agg(
            F.count("*").alias("finding_count"),
            F.count_distinct("server").alias("servers"),
        )
    )
    totals = {
        f"{name.lower()}_total": sum_if(F.col("severity") == name, "finding_count")
        for name in SEVERITY_RANKS
    }
    target_severity = F.when(F.col("critical_total") > 0, "CRITICAL").otherwise(
        "WARNING"
    )
    candidates = with_group_totals(issues, ["sweep_id"], **totals).filter(
        F.col("severity") == target_severity
    )
    ranked = top_n(
        candidates,
        ["sweep_id"],
        [F.desc("finding_count"), "category", "finding"],
        count,
        "issue_rank",
    )
    return ranked.select("sweep_id", "issue_rank", *candidates.drop("sweep_id").columns)


def grouped_findings(
    responses: DataFrame, evidence_lines: int = DEFAULT_EVIDENCE_LINES
) -> DataFrame:
    """Group findings that differ only in server and evidence into a single issue.

    Identical evidence is shown once; otherwise the first ``evidence_lines`` entries are listed by server.
    For whole-fleet sweeps ``servers`` holds a count; the names are available in the merged findings list.
    """
    normalized = materialize(
        findings(responses)
        .select(
            *RESPONSE_KEY,
            "whole_fleet",
            F.upper("severity").alias("severity"),
            *[F.lower(name).alias(name) for name in _TEXT_COLUMNS],
            F.nullif(F.lower("evidence"), F.lit("")).alias("evidence"),
        )
        .filter(F.col("severity").isin(*SEVERITY_RANKS))
    )
    issues = (
        normalized.groupBy(*_ISSUE_KEY, _server_name_or_null())
        .agg(F.count("*").alias("findings"), F.count_distinct("server").alias("count"))
        .groupBy(*_ISSUE_KEY)
        .agg(
            F.sum("findings").alias("finding_count"),
            _concat_sorted(_server_label(), _server_label(), ", ").alias("servers"),
        )
    )
    with_evidence = normalized.filter(F.col("evidence").isNotNull())
    evidence_counts = with_evidence.groupBy(*_ISSUE_KEY).agg(
        F.count("*").alias("texts"),
        F.count_distinct("evidence").alias("distinct_evidence"),
    )
    first_lines = (
        top_n(with_evidence, _ISSUE_KEY, ["server", "evidence"], evidence_lines, "line")
        .groupBy(*_ISSUE_KEY)
        .agg(
            F.min("evidence").alias("text"),
            _concat_sorted(
                F.col("line"), format_template("{server}: {evidence}"), "\n"
            ).alias("lines"),
        )
    )
    evidence_varies = F.col("distinct_evidence") > 1
    consolidated = issues.join(
        evidence_counts.join(first_lines, _ISSUE_KEY), _ISSUE_KEY, "left"
    ).select(
        *issues.columns,
        or_zero("distinct_evidence").alias("distinct_evidence"),
        F.when(evidence_varies, F.col("lines"))
        .otherwise(F.col("text"))
        .alias("evidence"),
        F.greatest(
            F.when(evidence_varies, F.col("texts") - evidence_lines), F.lit(0)
        ).alias("more_evidence"),
    )
    ranked = with_row_number(
        consolidated,
        ["sweep_id", "severity"],
        [F.desc("finding_count"), *_TEXT_COLUMNS],
        "issue_rank",
    )
    return ranked.select(
        "sweep_id",
        "severity",
        "issue_rank",
        *consolidated.drop("sweep_id", "severity").columns,
    )
