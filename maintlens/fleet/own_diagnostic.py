"""Convert this library's diagnostic output to the sweep format used by all fleet reports and exports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics.envelope import is_no_data_marker
from maintlens.functions.basics import lookup
from maintlens.functions.timing import instant
from maintlens.result_sets import REPORTED_SETS
from maintlens.sources.tables import declared_schema

# Table that stores a generated sweep's records, alongside ``sweep_calls``.
SWEEP_RECORDS = "sweep_records"

# Columns whose title in a collected table isn't simply the PascalCase form of their name.
_TITLES = {
    "object_name": "TableName",
    "last_error_message": "LastError",
    "position": "ProcessingPosition",
    "week_start": "WeekLabel",
    "delta_vs_prior_ms": "DeltaVsPrior",
}


def _to_column_title(name: Column) -> Column:
    return F.coalesce(
        lookup(name, _TITLES),
        F.replace(F.initcap(F.translate(name, "_", " ")), F.lit(" ")),
    )


def _with_record(envelope: DataFrame) -> DataFrame:
    """Add ``record``, a map from column title to value.

    Rows in a result set share a schema, so titles are computed once per distinct column list among the first
    rows. Rows with any other column list fall back to computing their titles individually.
    """
    titles = F.transform("_names", _to_column_title)
    column_lists = (
        envelope.filter("row_num = 1")
        .select(F.json_object_keys("row_data").alias("_names"))
        .distinct()
    )
    return (
        envelope.withColumn("record", F.from_json("row_data", "map<string, string>"))
        .withColumn("_names", F.map_keys("record"))
        .join(F.broadcast(column_lists.withColumn("_titles", titles)), "_names", "left")
        .withColumn(
            "record",
            F.map_from_arrays(F.coalesce("_titles", titles), F.map_values("record")),
        )
        .drop("_names", "_titles")
    )


def _call_columns(sweep_id: int) -> dict[str, Column]:
    sweep_id_col = F.lit(sweep_id).cast("bigint")
    return {"sweep_id": sweep_id_col, "call_id": F.xxhash64(sweep_id_col, "server")}


def as_calls(envelope: DataFrame, sweep_id: int, as_of: datetime) -> DataFrame:
    """Build a successful call with no tables for each server in a published envelope, including those with no log."""
    field_values = {
        **_call_columns(sweep_id),
        "server_entry": F.col("server"),
        "called_at": instant(as_of),
    }
    schema = declared_schema("sweep_calls")
    columns = [
        F.lit(field_values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return envelope.select("server").distinct().select(columns)


def as_records(envelope: DataFrame, sweep_id: int) -> DataFrame:
    """Convert a published envelope to result set records, excluding no-data markers from the findings."""
    set_name = F.col("set_name")
    reported_rows = envelope.filter(
        set_name.isin(*REPORTED_SETS)
        & ~(is_no_data_marker() & (set_name == "Recommendations"))
    )
    records = _with_record(reported_rows).withColumns(_call_columns(sweep_id))
    return records.select(
        "sweep_id",
        F.lower("server").alias("server"),
        "call_id",
        "set_name",
        "row_num",
        "record",
    )
