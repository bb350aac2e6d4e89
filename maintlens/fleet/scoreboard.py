"""Reports on the collected dashboards and tables: ranking, trend, regrading and detail sections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics.scores import TITLES, grading_profiles, apply_grading_profile
from maintlens.fleet.answers import (
    RESPONSE_KEY,
    MAX_DISPLAY_ROWS,
    cell,
    findings_of,
    first_row_of_category,
    get_result_table,
)
from maintlens.functions.basics import ColumnOrName, first_matching_label, lookup
from maintlens.functions.text import or_empty
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import (
    previous_non_null,
    with_row_number,
    recency,
    scan,
)
from maintlens.result_sets import REPORTED_SETS

# Sorts servers with a null score last.
MISSING_SCORE_SENTINEL = 999

# Maximum rows per result set in a server's detail section.
SECTION_ROW_LIMITS = {
    name: 5 for name in REPORTED_SETS if name != "Recommendations"
} | {
    "Dashboard": MAX_DISPLAY_ROWS,
    "RunHealth": 1,
    "EfficacyTrend": 8,
}


def _with_dashboard(responses: DataFrame) -> DataFrame:
    return responses.withColumn("dashboard", get_result_table("Dashboard"))


def _dashboard_cell(row: ColumnOrName, column_name: str) -> Column:
    return cell(row, "dashboard.lower_names", column_name)


def _parse_score(row: ColumnOrName) -> Column:
    return _dashboard_cell(row, "Score").try_cast("int").alias("score")


def scoreboard(responses: DataFrame) -> DataFrame:
    """Rank each sweep's servers worst first: by lowest overall score, then most critical findings."""

    def count_findings(severity: str) -> Column:
        matching = F.filter(
            "findings.severity", lambda value: F.upper(value) == severity
        )
        return F.size(matching).cast("bigint").alias(severity.lower())

    servers = (
        _with_dashboard(responses)
        .withColumn("recommendations", get_result_table("Recommendations"))
        .withColumn("findings", findings_of("recommendations"))
        .withColumn(
            "overall",
            F.coalesce(
                first_row_of_category("dashboard", "OVERALL"),
                F.get("dashboard.rows", 0),
            ),
        )
        .select(
            *RESPONSE_KEY,
            _parse_score("overall"),
            or_empty(_dashboard_cell("overall", "Grade")).alias("grade"),
            or_empty(_dashboard_cell("overall", "Headline")).alias("headline"),
            count_findings("CRITICAL"),
            count_findings("WARNING"),
        )
    )
    order_by = [
        F.coalesce("score", F.lit(MISSING_SCORE_SENTINEL)),
        F.desc("critical"),
        "server",
    ]
    return with_row_number(servers, ["sweep_id"], order_by, "position")


def score_trend(responses: DataFrame) -> DataFrame:
    """Compare each server's overall score with its previous assessment, skipping sweeps with no score."""
    assessments = (
        _with_dashboard(responses)
        .select(
            *RESPONSE_KEY,
            "called_at",
            "call_id",
            _parse_score(first_row_of_category("dashboard", "OVERALL")),
        )
        .filter(F.col("score").isNotNull())
    )
    order_by = ["called_at", "call_id"]
    score_history = scan(
        assessments,
        ["server"],
        order_by,
        previous_score=previous_non_null("score"),
        recency=recency(),
    )
    change = F.try_subtract("score", "previous_score")
    return score_history.select(
        *RESPONSE_KEY,
        "called_at",
        "score",
        "previous_score",
        change.alias("score_change"),
        first_matching_label(
            {"UP": change > 0, "DOWN": change < 0, "SAME": change == 0}, "FIRST"
        ).alias("direction"),
        "recency",
    )


def regraded_dashboards(responses: DataFrame, servers: DataFrame) -> DataFrame:
    """Apply each registered server's grade overrides and weights to its collected dashboards."""
    graded = (
        _with_dashboard(responses)
        .select(
            *RESPONSE_KEY,
            "dashboard",
            *[
                first_row_of_category("dashboard", title).alias(name)
                for name, title in TITLES.items()
            ],
        )
        .select(
            *RESPONSE_KEY,
            *[
                F.struct(
                    _parse_score(name), _dashboard_cell(name, "Grade").alias("grade")
                ).alias(name)
                for name in TITLES
            ],
        )
    )
    regraded = apply_grading_profile(
        skew_join(graded, grading_profiles(servers), ["server"])
    )
    return regraded.select(
        *RESPONSE_KEY, F.inline("regraded"), "overall_score", "overrides_active"
    )


def detail_sections(responses: DataFrame) -> DataFrame:
    """Unpivot the first rows of each server's tables into one row per cell, with the count of omitted rows."""
    row_limit = lookup("set_name", SECTION_ROW_LIMITS)
    section_columns = [*RESPONSE_KEY, "set_name", "more_rows"]
    placeholder = F.when(F.col("set_name") == "RunHealth", "N/A").otherwise("")
    return (
        responses.select(*RESPONSE_KEY, F.inline("tables"))
        .withColumn(
            "more_rows",
            F.greatest(F.col("row_count") - row_limit, F.lit(0)).cast("bigint"),
        )
        .select(
            *section_columns,
            "column_names",
            F.posexplode(F.slice("rows", F.lit(1), row_limit)).alias(
                "row_index", "row"
            ),
        )
        .select(
            *section_columns,
            "row_index",
            "row",
            F.posexplode("column_names").alias("column_index", "column_name"),
        )
        .select(
            *RESPONSE_KEY,
            "set_name",
            (F.col("row_index") + 1).alias("row_num"),
            (F.col("column_index") + 1).alias("column_num"),
            "column_name",
            F.coalesce(F.get("row", "column_index"), placeholder).alias("value"),
            "more_rows",
        )
    )
