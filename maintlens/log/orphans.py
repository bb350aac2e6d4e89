"""Cleanup job that closes orphaned runs, which terminated without writing an END marker."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.functions.timing import in_lookback_window, instant
from maintlens.functions.xml import to_flat_xml
from maintlens.log.kinds import END, RowKind
from maintlens.log.runs import parse_markers, settle_markers
from maintlens.names import RUN_KEY
from maintlens.operators.ordered import with_row_number
from maintlens.sources.store import AppendTable

CLEANUP_COMMAND = "Closed by maintlens orphan cleanup"

# A cleanup END is a regular END marker that also references the START it closes.
_CLEANUP_END = RowKind(
    END.command_type,
    END.root,
    texts={"run_label": "RunLabel", "stop_reason": "StopReason"},
    integers={"start_log_id": "StartLogId"},
    times={"started_at": "StartedAt"},
)


def find_orphans(
    log: DataFrame, as_of: datetime, hours: int = 24, days_back: int = 30
) -> DataFrame:
    """Return runs that started more than ``hours`` before ``as_of`` and have no END marker.

    STARTs and ENDs use the same lookback window. Otherwise an old, finished run whose END falls outside it
    would be marked as killed. The window excludes ``as_of``, so cleanup rows at that time are included explicitly.
    """
    is_cleanup_row = (F.col("start_time") == instant(as_of)) & (
        F.col("command") == CLEANUP_COMMAND
    )
    recent_log = log.filter(
        in_lookback_window("start_time", timedelta(days=days_back), as_of)
        | is_cleanup_row
    )
    runs = settle_markers(parse_markers(recent_log))
    is_overdue = F.col("start_time") < instant(as_of - timedelta(hours=hours))
    return runs.filter(F.col("end_log_id").isNull() & is_overdue).select(
        *RUN_KEY, "start_log_id", F.col("start_time").alias("started_at")
    )


def close_orphans(
    log_table: AppendTable, as_of: datetime, hours: int = 24, days_back: int = 30
) -> DataFrame:
    """Append a KILLED END marker for each orphaned run in the log table, and return details of the new rows.

    New IDs are negative and decreasing, so they can't collide with IDs that the servers issue later.
    """
    log = log_table.read()
    min_log_id = log.agg(F.least(F.min("log_id"), F.lit(0))).first()[0]
    orphans = with_row_number(
        find_orphans(log, as_of, hours, days_back), [], ["start_log_id"], "number"
    )
    summary_xml = to_flat_xml(
        END.root,
        {element: F.col(name) for name, element in _CLEANUP_END.fields.items()},
    )
    ends = orphans.withColumn("stop_reason", F.lit("KILLED")).withColumns(
        {
            "log_id": F.lit(min_log_id) - F.col("number"),
            "command_type": F.lit(END.command_type),
            "command": F.lit(CLEANUP_COMMAND),
            "start_time": instant(as_of),
            "end_time": instant(as_of),
            "error_number": F.lit(0),
            "extended_info": summary_xml,
        }
    )
    return _CLEANUP_END.parse(log_table.append(ends)).select(
        *RUN_KEY,
        "stop_reason",
        F.col("end_time").alias("closed_at"),
        "start_log_id",
        "started_at",
        F.col("log_id").alias("end_log_id"),
    )
