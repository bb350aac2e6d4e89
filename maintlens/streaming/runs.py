"""Track runs in the log stream. A run's rows may arrive out of order and across micro-batches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maintlens.functions.basics import first_matching_label, or_zero, percent
from maintlens.functions.timing import instant, week_start
from maintlens.log.runs import (
    is_killed,
    parse_markers,
    own_completion_pct,
    settle_markers,
)
from maintlens.log.updates import RUN_TOTALS, parse_updates, run_totals
from maintlens.names import RUN_KEY
from maintlens.operators.groups import union_all, with_group_totals
from maintlens.sources.store import AppendTable, KeyedTable
from maintlens.streaming.job import StreamJob

_MARKERS_SCHEMA = """
    server string, run_label string, start_log_id bigint, start_time timestamp_ntz,
    end_log_id bigint, end_time timestamp_ntz, stop_reason string
"""
_MARKERS_WITH_COUNTS_SCHEMA = (
    f"{_MARKERS_SCHEMA}, stats_found bigint, stats_processed bigint"
)
_LEDGER_SCHEMA = f"{_MARKERS_WITH_COUNTS_SCHEMA}, log_id bigint, failed boolean, scored boolean, duration_ms bigint, week date"
_HISTORY_SCHEMA = ", ".join(
    [_MARKERS_WITH_COUNTS_SCHEMA, *[f"{name} bigint" for name in RUN_TOTALS]]
)


class RunStatus(StreamJob):
    """Maintains one row per run with the highest-priority START and END markers received so far.

    The status is derived at read time, because a run can time out without any new row arriving.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, as_of: datetime, hours: int = 24
    ):
        super().__init__(output_dir)
        self.overdue_before = as_of - timedelta(hours=hours)
        self.runs = KeyedTable(
            spark,
            f"{self.output_dir}/runs",
            StructType.fromDDL(_MARKERS_SCHEMA),
            RUN_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_markers(stream).select(*self.runs.schema.names)

    def apply(self, batch: DataFrame) -> None:
        self.runs.merge(batch, settle_markers)

    def read(self) -> DataFrame:
        """Return each run with its status: COMPLETED, RUNNING or KILLED (by cleanup or timeout)."""
        is_running = F.col("end_log_id").isNull() & (
            F.col("start_time") >= instant(self.overdue_before)
        )
        status = first_matching_label(
            {"RUNNING": is_running, "KILLED": is_killed()}, "COMPLETED"
        )
        started_runs = self.runs.read().filter(F.col("start_log_id").isNotNull())
        return started_runs.select(
            *RUN_KEY, status.alias("status"), "start_time", "end_time", "stop_reason"
        )


class HealthHistory(StreamJob):
    """Maintains one row per run with its markers and update totals.

    Totals are additive, so they are computed from a ledger deduplicated by ``log_id`` to avoid double counting.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(output_dir)
        self.ledger = AppendTable(
            spark,
            f"{self.output_dir}/ledger",
            StructType.fromDDL(_LEDGER_SCHEMA),
            "week",
        )
        self.history = KeyedTable(
            spark,
            f"{self.output_dir}/history",
            StructType.fromDDL(_HISTORY_SCHEMA),
            RUN_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        log_with_week = stream.withColumn("week", week_start("start_time"))
        updates = (
            parse_updates(log_with_week)
            .filter(F.col("run_label").isNotNull())
            .drop("start_time", "end_time")
        )
        return union_all(
            [parse_markers(log_with_week, "log_id", "week"), updates]
        ).select(*self.ledger.schema.names)

    def apply(self, batch: DataFrame) -> None:
        self.ledger.append_unseen(batch.distinct(), ["log_id"])
        self.history.catch_up(self.ledger, self._as_partial_runs, self._settle)

    @staticmethod
    def _as_partial_runs(df: DataFrame) -> DataFrame:
        is_marker = F.coalesce("start_log_id", "end_log_id").isNotNull()
        return union_all([df.filter(is_marker), run_totals(df.filter(~is_marker))])

    @staticmethod
    def _settle(partial_runs: DataFrame) -> DataFrame:
        return settle_markers(
            partial_runs, *[or_zero(F.sum(name)).alias(name) for name in RUN_TOTALS]
        )

    def read(self) -> DataFrame:
        """Return health metrics for each finished run.

        ``max_start_time`` is the server's high-water mark: the start time of its latest finished run.
        """
        finished_runs = self.history.read().filter(
            F.col("start_log_id").isNotNull() & ~is_killed()
        )
        health = finished_runs.select(
            *RUN_KEY,
            "start_time",
            own_completion_pct().alias("completion_pct"),
            "updates",
            "failed_updates",
            "update_ms",
            percent("scored_updates", "updates").alias("coverage_pct"),
        )
        return with_group_totals(health, ["server"], max_start_time=F.max("start_time"))
