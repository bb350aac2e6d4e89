"""Extract each server's response from raw calls and classify its unnamed tables into named result sets.

Tables and columns vary between builds of the diagnostic, so tables are identified by their columns
and cells are looked up by case-insensitive column name.

Sweeps generated by this library store their result sets in ``long_rows``, one record per row, and their calls
contain no tables. This avoids holding all rows of a high-volume server in a single value.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import (
    ColumnOrName,
    to_column,
    first_matching_label,
    or_zero,
)
from maintlens.functions.text import or_empty, trim_to_null
from maintlens.operators.groups import first_per_group
from maintlens.result_sets import REPORTED_SETS, SIGNATURES

# Maps each finding field to its column title in the Recommendations result set.
FINDING_COLUMN_TITLES = {
    "severity": "Severity",
    "category": "Category",
    "finding": "Finding",
    "evidence": "Evidence",
    "recommendation": "Recommendation",
    "example_call": "ExampleCall",
}

RESPONSE_KEY = ["sweep_id", "server"]

# Maximum rows a report shows per server and result set, except for findings. Exports read the full records.
MAX_DISPLAY_ROWS = 20


def with_server(calls: DataFrame) -> DataFrame:
    """Add ``server``: the trimmed, lowercased ``server_entry``, or null if it is blank."""
    return calls.withColumn("server", F.lower(trim_to_null("server_entry")))


def _infer_set_name(lower_names: Column) -> Column:
    def matches_signature(signature: tuple[str, ...]) -> Column:
        return (
            F.size(
                F.array_except(F.lit([name.lower() for name in signature]), lower_names)
            )
            == 0
        )

    return first_matching_label(
        {name: matches_signature(signature) for name, signature in SIGNATURES.items()}
    )


@cache
def _classify_tables() -> Column:
    def normalize_table(table: Column) -> Column:
        names = F.coalesce(table["column_names"], F.array())
        return F.struct(
            names.alias("column_names"),
            F.transform(names, lambda name: F.lower(name)).alias("lower_names"),
            F.coalesce(table["cells"], F.array()).alias("rows"),
            or_zero(F.array_size(table["cells"])).alias("row_count"),
        )

    tables = F.transform(F.coalesce("result_tables", F.array()), normalize_table)
    return F.transform(
        tables,
        lambda table: table.withField(
            "set_name", _infer_set_name(table["lower_names"])
        ),
    )


def _is_replaced(set_name: Column, index: Column) -> Column:
    """Check whether ``tables`` contains another table of the same result set after ``index``."""
    return F.array_contains(
        F.slice("tables.set_name", index + 2, F.size("tables")), set_name
    )


def _get_latest_successful_calls(calls: DataFrame, tables: Column) -> DataFrame:
    successful_calls = with_server(calls.filter(F.col("error_text").isNull())).filter(
        F.col("server").isNotNull()
    )
    classified = successful_calls.withColumn("tables", _classify_tables())
    return first_per_group(
        classified.select(
            *RESPONSE_KEY, "call_id", "called_at", tables.alias("tables")
        ),
        RESPONSE_KEY,
        [F.desc("call_id")],
    )


def get_responses(
    calls: DataFrame,
    set_names: Iterable[str] = REPORTED_SETS,
    long_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the latest successful call per sweep and server, with the last table of each requested result set.

    ``tables`` holds structs of ``set_name``, ``column_names``, ``lower_names``, ``row_count`` and ``rows``. Other
    result sets are dropped before the shuffle. ``whole_fleet`` flags responses built from ``long_rows``.
    """
    requested_sets = list(set_names)
    if long_rows is not None:
        return _build_nested_responses(
            calls, long_rows.filter(F.col("set_name").isin(requested_sets))
        )
    selected_tables = F.filter(
        "tables",
        lambda table, index: table["set_name"].isin(requested_sets)
        & ~_is_replaced(table["set_name"], index).eqNullSafe(True),
    )
    return _get_latest_successful_calls(calls, selected_tables).withColumn(
        "whole_fleet", F.lit(False)
    )


def _build_nested_responses(calls: DataFrame, long_rows: DataFrame) -> DataFrame:
    """Nest ``long_rows`` into responses, counting all records but keeping only those a report can display."""
    is_displayed = (F.col("row_num") <= MAX_DISPLAY_ROWS) | (
        F.col("set_name") == "Recommendations"
    )
    display_row = F.when(
        is_displayed, F.struct("row_num", F.map_values("record").alias("cells"))
    )
    result_sets = long_rows.groupBy("call_id", "set_name").agg(
        F.min_by(F.map_keys("record"), "row_num").alias("column_names"),
        F.sort_array(F.collect_list(display_row))["cells"].alias("rows"),
        F.count("*").alias("row_count"),
    )
    lower_names = F.transform("column_names", lambda name: F.lower(name)).alias(
        "lower_names"
    )
    table = F.struct("column_names", lower_names, "rows", "row_count", "set_name")
    tables = result_sets.groupBy("call_id").agg(F.collect_list(table).alias("tables"))
    responses = (
        with_server(calls)
        .join(tables, "call_id", "left")
        .withColumn("tables", F.coalesce("tables", F.array()))
    )
    return responses.select(
        *RESPONSE_KEY,
        "call_id",
        "called_at",
        "tables",
        F.lit(True).alias("whole_fleet"),
    )


def get_table_routing(calls: DataFrame) -> DataFrame:
    """Return one row per response table with its result set and status: USED, REPLACED or UNMATCHED."""
    set_name = F.col("table.set_name")
    status = first_matching_label(
        {
            "UNMATCHED": set_name.isNull(),
            "REPLACED": _is_replaced(set_name, F.col("index")),
        },
        "USED",
    )
    table_summaries = F.transform(
        "tables",
        lambda table: F.struct(
            table["set_name"].alias("set_name"), F.size(table["rows"]).alias("size")
        ),
    )
    return (
        _get_latest_successful_calls(calls, table_summaries)
        .select("*", F.posexplode("tables").alias("index", "table"))
        .select(
            "call_id",
            (F.col("index") + 1).alias("table_num"),
            *RESPONSE_KEY,
            F.col("table.size").cast("bigint").alias("row_count"),
            set_name,
            status.alias("status"),
        )
    )


def _get_value_by_key(
    values: ColumnOrName, keys: ColumnOrName, key: Column | str
) -> Column:
    return F.get(values, F.array_position(keys, key).cast("int") - 1)


def get_result_table(set_name: str) -> Column:
    """Return the response's table for ``set_name``, or null if there is none."""
    return _get_value_by_key("tables", "tables.set_name", set_name)


def cell(row: ColumnOrName, lower_names: ColumnOrName, column_name: str) -> Column:
    """Return the row's value in the first column matching ``column_name``, or null if there is none."""
    return _get_value_by_key(row, lower_names, column_name.lower())


def first_row_of_category(table: ColumnOrName, category: str) -> Column:
    """Return the table's first row whose Category matches ``category``, ignoring case."""
    table = to_column(table)
    categories = F.transform(
        table["rows"], lambda row: F.lower(cell(row, table["lower_names"], "Category"))
    )
    return _get_value_by_key(table["rows"], categories, category.lower())


def as_record(table: Column, row: Column) -> Column:
    """Convert a row to a map keyed by original column name, keeping the first of any case-insensitive duplicates."""
    names = table["lower_names"]
    entries = F.transform(
        table["column_names"], lambda name, index: F.struct(name, F.get(row, index))
    )
    return F.map_from_entries(
        F.filter(
            entries,
            lambda _, index: F.array_position(names, F.get(names, index)) == index + 1,
        )
    )


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode each response's tables into rows with ``set_name``, a 1-based ``row_num`` and ``record``."""
    return (
        responses.select(*RESPONSE_KEY, "call_id", F.explode("tables").alias("table"))
        .select(
            *RESPONSE_KEY,
            "call_id",
            F.col("table").dropFields("rows").alias("header"),
            F.posexplode("table.rows"),
        )
        .select(
            *RESPONSE_KEY,
            "call_id",
            "header.set_name",
            (F.col("pos") + 1).alias("row_num"),
            as_record(F.col("header"), F.col("col")).alias("record"),
        )
    )


@cache
def findings_of(recommendations: str) -> Column:
    """Convert the Recommendations table in the named column to an array of findings, with nulls as empty strings."""
    table = F.col(recommendations)

    def to_finding(row: Column) -> Column:
        cells = {
            name: cell(row, table["lower_names"], title)
            for name, title in FINDING_COLUMN_TITLES.items()
        }
        return F.struct(*[or_empty(value).alias(name) for name, value in cells.items()])

    return F.transform(F.coalesce(table["rows"], F.array()), to_finding)


def findings(responses: DataFrame) -> DataFrame:
    """Return one row per finding in each response, including duplicates."""
    tables = responses.withColumn(
        "recommendations", get_result_table("Recommendations")
    )
    return tables.select(
        *RESPONSE_KEY,
        "call_id",
        "whole_fleet",
        F.inline(findings_of("recommendations")),
    )
