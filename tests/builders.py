"""Builders for small input tables and their rows. All names and values in the tests are synthetic."""

import itertools
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from maintlens.sources.schemas import SCHEMAS
from maintlens.sources.tables import DEFAULT_AS_OF

NOW = DEFAULT_AS_OF

_ids = itertools.count(1)


def at(minutes: float = 0, days_ago: float = 3) -> datetime:
    """Return the timestamp ``days_ago`` days before ``NOW``, plus ``minutes``."""
    return NOW - timedelta(days=days_ago) + timedelta(minutes=minutes)


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is an input table name or a DDL string; omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def append_table_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet part file to a table under ``data_dir``."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), table_dir / f"part-{next(_ids):06d}.parquet"
    )


def document(root: str, **fields: object) -> str:
    """Build a flat XML document, omitting null fields."""
    children = "".join(
        f"<{name}>{escape(str(value))}</{name}>"
        for name, value in fields.items()
        if value is not None
    )
    return f"<{root}>{children}</{root}>"


def log_row(command_type: str, time: datetime, extended_info: str | None) -> dict:
    """Build a completed log row for server ``s1`` with an auto-incrementing id."""
    return {
        "log_id": next(_ids),
        "server": "s1",
        "command_type": command_type,
        "command": "",
        "start_time": time,
        "end_time": time,
        "error_number": 0,
        "extended_info": extended_info,
    }


def start(label: str | None, time: datetime, **fields: object) -> dict:
    return log_row(
        "RUN_START",
        time,
        document("Parameters", **{"RunLabel": label, "Version": "3.9", **fields}),
    )


def end(label: str | None, time: datetime, **fields: object) -> dict:
    return log_row(
        "RUN_END",
        time,
        document("Summary", **{"RunLabel": label, "StopReason": "COMPLETED", **fields}),
    )


def run(
    label: str,
    started: datetime,
    ended: datetime,
    settings: Mapping | None = None,
    **summary: object,
) -> list[dict]:
    """Build the RUN_START and RUN_END log rows for a run."""
    return [start(label, started, **(settings or {})), end(label, ended, **summary)]


def update(
    label: str | None,
    time: datetime,
    ms: int | None = 1000,
    name: str = "Db.dbo.T.s",
    **fields: object,
) -> dict:
    """Build an UPDATE_STATISTICS log row for a four-part statistic name. ``end_time`` is null if ``ms`` is None."""
    name_parts = dict(
        zip(
            ("database_name", "schema_name", "object_name", "statistics_name"),
            name.split("."),
        )
    )
    row = log_row(
        "UPDATE_STATISTICS", time, document("ExtendedInfo", RunLabel=label, **fields)
    )
    return (
        row
        | name_parts
        | {"end_time": None if ms is None else time + timedelta(milliseconds=ms)}
    )


def statistic(stat_id: int, name: str = "Db.dbo.T.s", **overrides: object) -> dict:
    """Build a catalog row for server ``s1`` that qualifies under the default threshold."""
    name_parts = dict(
        zip(
            ("database_name", "schema_name", "object_name", "statistics_name"),
            name.split("."),
        )
    )
    flags = dict.fromkeys(
        ("is_system_database", "in_availability_group", "no_recompute", "auto_created"),
        False,
    )
    defaults = {
        "modification_counter": 10_000,
        "table_rows": 1000,
        "last_updated": at(),
        "n_columns": 1,
    }
    return {
        "stat_id": stat_id,
        "server": "s1",
        **name_parts,
        **flags,
        **defaults,
        **overrides,
    }


def job(job_id: int, **overrides: object) -> dict:
    defaults = {
        "server": "s1",
        "job_name": f"job{job_id}",
        "start_at": NOW,
        "database_list": "ALL_DATABASES",
    }
    return {"job_id": job_id, **defaults, **overrides}


def server(name: str = "s1", **overrides: object) -> dict:
    return {"server": name, "engine_version": 16, "utc_offset_minutes": 0, **overrides}


def event(event_id: int, name: str, time: datetime, **overrides: object) -> dict:
    defaults = {
        "server": "s1",
        "session_id": 51,
        "database_name": "Db",
        "sql_text": "UPDATE STATISTICS t",
    }
    return {
        "event_id": event_id,
        "event_name": name,
        "event_time": time,
        "received_at": time,
        **defaults,
        **overrides,
    }


def result_table(columns: str, *rows: Iterable | None) -> dict:
    """Build an unnamed result table. ``columns`` is a comma-separated list of column names."""
    return {
        "column_names": columns.split(","),
        "cells": [row if row is None else list(row) for row in rows],
    }


def sweep_call(
    server_entry: str | None,
    *tables: Mapping | None,
    sweep_id: int = 1,
    error: str | None = None,
) -> dict:
    """Build a sweep call row with an auto-incrementing id."""
    return {
        "call_id": next(_ids),
        "sweep_id": sweep_id,
        "server_entry": server_entry,
        "called_at": at(sweep_id),
        "elapsed_seconds": 1.5,
        "error_text": error,
        "result_tables": list(tables) or None,
    }
