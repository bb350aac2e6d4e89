"""Ingestion job that validates the raw log and publishes typed tables for the diagnostic window."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import first_matching_label, is_true, lookup
from maintlens.functions.timing import in_lookback_window, parse_iso_time
from maintlens.functions.xml import (
    as_flat,
    prevent_inlining,
    build_field_exprs,
    is_well_formed,
)
from maintlens.log.kinds import DENIED, END, REMAINING, START, UPDATE, RowKind
from maintlens.log.remainders import with_remainder
from maintlens.log.runs import (
    END_FIELDS,
    PARAMETERS,
    runs_from_markers,
    typed_parameters,
)
from maintlens.log.updates import is_scored, is_skip_marker, with_outcomes
from maintlens.names import RUN_KEY
from maintlens.operators.groups import union_all
from maintlens.sources.store import Publication, write_tables
from maintlens.sources.tables import enforce_schema
from maintlens.workspace import stage_partitioned

TYPED_TABLES = {
    "updates": UPDATE,
    "run_starts": START,
    "run_ends": END,
    "denials": DENIED,
    "remainders": REMAINING,
}
QUARANTINE = "quarantine"
LOAD_REPORT = "load_report"
DAY = "day"

_LABELLED_KINDS = (START, END, REMAINING)
_REJECTED_DISPOSITIONS = ("BAD_XML", "NO_LABEL")
_NO_TABLE = "passed_over"


def load_log(
    log: DataFrame, output_dir: str, as_of: datetime, days_back: int = 30
) -> DataFrame:
    """Publish one typed table per command type, a quarantine table and a load report; return the report.

    Rows from other tools, rows outside the window and skip markers are counted but not loaded. Rows with
    malformed XML and markers without a run label are quarantined unchanged, with the rejection reason. The
    report accounts for every input row, and its metrics for written rows are read back from the tables.
    The log is scanned once, and the tables are partitioned by ``day``. Each load is a full refresh.
    """
    spark = log.sparkSession
    log = enforce_schema(log, "command_log")
    classified = _classify_rows(log, as_of, days_back).withColumn(
        "destination", _destination_table()
    )
    staged = stage_partitioned(classified, "classified-log", ["destination"])
    staged = staged.withColumn(DAY, F.col("start_time").cast("date"))

    def filter_by_destination(table: str) -> DataFrame:
        return staged.filter(F.col("destination") == table).drop("destination")

    tables = {
        name: _build_typed_table(filter_by_destination(name), kind)
        for name, kind in TYPED_TABLES.items()
    }
    tables[QUARANTINE] = filter_by_destination(QUARANTINE).select(
        *log.columns, "disposition", DAY
    )

    with Publication(spark, output_dir).new_edition() as version_dir:
        written = write_tables(spark, version_dir, tables, DAY)
        loaded = [
            written[name].withColumns(
                {
                    "command_type": F.lit(kind.command_type),
                    "disposition": F.lit("LOADED"),
                }
            )
            for name, kind in TYPED_TABLES.items()
        ]
        report = _build_load_report(
            [filter_by_destination(_NO_TABLE), written[QUARANTINE], *loaded]
        )
        return write_tables(spark, version_dir, {LOAD_REPORT: report})[LOAD_REPORT]


def loaded_runs(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Assemble runs from the ingested START and END tables without parsing any XML."""
    parameter_exprs = [
        f"parameters[{index}] AS {name}" for index, name in enumerate(PARAMETERS)
    ]
    starts = starts.selectExpr(
        *RUN_KEY, "log_id AS start_log_id", "start_time", "version", *parameter_exprs
    )
    ends = ends.selectExpr(*RUN_KEY, "log_id AS end_log_id", "end_time", *END_FIELDS)
    return runs_from_markers(union_all([starts, ends]))


def _classify_rows(log: DataFrame, as_of: datetime, days_back: int) -> DataFrame:
    """Assign each row a single ``disposition`` and parse its XML document.

    Updates, the bulk of the log, get their fields extracted. Other kinds get a validated ``flat`` document or a
    ``remainder``. Only documents that fail to parse are rechecked, to distinguish a wrong root from malformed XML.
    """
    skip_reason = first_matching_label(
        {
            "FOREIGN": ~is_true(
                F.col("command_type").isin(
                    [kind.command_type for kind in TYPED_TABLES.values()]
                )
            ),
            "OUTSIDE_WINDOW": ~is_true(
                in_lookback_window("start_time", timedelta(days=days_back), as_of)
            ),
            "SKIP_MARKER": is_skip_marker(),
        }
    )
    flat_xml_by_type = {
        kind.command_type: as_flat(
            "extended_info", kind.root, tuple(kind.fields.values())
        )
        for kind in (UPDATE, START, END, DENIED)
    }
    should_parse = F.isnull("passed_over")
    df = log.withColumn("passed_over", skip_reason)
    df = with_remainder(df, F.when(should_parse, REMAINING.own_document()))
    df = df.withColumn(
        "flat",
        prevent_inlining(
            F.when(should_parse, lookup("command_type", flat_xml_by_type))
        ),
    )
    df = df.selectExpr("*", *build_field_exprs("flat", UPDATE.fields, UPDATE.integers))

    is_unparsed = (
        F.isnotnull("extended_info")
        & F.isnull("remainder")
        & ~is_true(F.col("flat") != "")
    )
    needs_label = F.col("command_type").isin(
        [kind.command_type for kind in _LABELLED_KINDS]
    )
    rejection_rules = {
        "BAD_XML": is_unparsed & ~is_well_formed("extended_info"),
        "NO_LABEL": needs_label
        & F.coalesce("run_label", "remainder.run_label").isNull(),
    }
    df = df.withColumn(
        "disposition",
        F.coalesce("passed_over", first_matching_label(rejection_rules, "LOADED")),
    )
    retained_xml = {
        "extended_info": F.when(
            F.col("disposition").isin(*_REJECTED_DISPOSITIONS), F.col("extended_info")
        ),
        "flat": F.when(~UPDATE.matches(), F.col("flat")),
    }
    return df.withColumns(retained_xml).drop("passed_over")


def _destination_table() -> Column:
    """Return the destination table of a classified row, or ``_NO_TABLE`` if the row is skipped."""
    disposition = F.col("disposition")
    routes = {
        name: (disposition == "LOADED") & kind.matches()
        for name, kind in TYPED_TABLES.items()
    }
    return first_matching_label(
        {**routes, QUARANTINE: disposition.isin(*_REJECTED_DISPOSITIONS)}, _NO_TABLE
    )


def _build_typed_table(df: DataFrame, kind: RowKind) -> DataFrame:
    if kind is UPDATE:
        typed = with_outcomes(df).withColumn("scored", is_scored())
        return typed.drop(
            "command_type", "extended_info", "flat", "remainder", "disposition"
        )
    if kind is REMAINING:
        return df.select("log_id", "server", "start_time", "remainder.*", DAY)
    field_exprs = build_field_exprs(
        "flat", kind.fields, () if kind is START else kind.integers
    )
    typed = df.selectExpr(
        "log_id", "server", "start_time", "end_time", *field_exprs, DAY
    )
    timestamps = {name: parse_iso_time(name) for name in kind.times}
    return typed.withColumns(typed_parameters() if kind is START else timestamps)


def _build_load_report(dfs: list[DataFrame]) -> DataFrame:
    keys = ["server", "command_type", "disposition"]
    return (
        union_all(df.select(*keys, "start_time") for df in dfs)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
