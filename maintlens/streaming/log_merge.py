"""Merge a change data capture (CDC) feed into the stored command log."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maintlens.functions.basics import is_true, int_divide
from maintlens.operators.groups import first_per_group
from maintlens.sources.schemas import SCHEMAS
from maintlens.sources.store import KeyedTable, Publication
from maintlens.streaming.job import StreamJob

_SCHEMA = f"{SCHEMAS['command_log']}, origin string, change_id bigint, is_purged boolean, id_range bigint"

ROWS_PER_RANGE = 2_000_000


class LogMerge(StreamJob):
    """Applies inserts, updates and deletes to the log, keeping the highest ``change_id`` for each row.

    Each row stores its ``change_id`` and deletes leave tombstones, so an out-of-order change cannot reopen
    a closed row or restore a deleted one. Deletes carry only the id, so the log is partitioned by id range
    and a batch reads only the affected partitions.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(output_dir)
        path = f"{self.output_dir}/command_log"
        self.log = KeyedTable(
            spark, path, StructType.fromDDL(_SCHEMA), ["log_id"], "id_range"
        )
        self.layout = Publication(spark, f"{self.output_dir}/layout")

    def start_from(
        self, snapshot: DataFrame, rows_per_range: int = ROWS_PER_RANGE
    ) -> None:
        """Load the initial snapshot, unless the log is already initialized.

        The id range width is set permanently from the snapshot's average id gap, so that each partition
        holds about ``rows_per_range`` rows.
        """
        if self.log.version():
            return
        avg_id_gap = F.try_divide(
            F.max("log_id").cast("double") - F.min("log_id"), F.count("*")
        )
        range_width = F.least(
            F.greatest(avg_id_gap, F.lit(1.0)) * rows_per_range, F.lit(2.0**62)
        ).cast("bigint")
        self.layout.publish({"id_ranges": snapshot.agg(range_width.alias("width"))})
        self.log.upsert(
            self._ranged(snapshot).withColumns(
                {"origin": F.lit("KEPT"), "is_purged": F.lit(False)}
            )
        )

    def apply(self, batch: DataFrame) -> None:
        batch = self._ranged(batch)
        existing = self.log.lookup(batch).select(
            "log_id", "origin", F.col("change_id").alias("stored_change_id")
        )
        new_changes = (
            first_per_group(batch, ["log_id"], [F.desc("change_id")])
            .join(existing, "log_id", "left")
            .filter(~is_true(F.col("change_id") <= F.col("stored_change_id")))
        )
        origin = F.when(F.col("origin").isin("KEPT", "REPLACED"), "REPLACED").otherwise(
            "ADDED"
        )
        self.log.upsert(
            new_changes.withColumns(
                {"origin": origin, "is_purged": F.col("operation") == "DELETE"}
            )
        )

    def read(self) -> DataFrame:
        """Return the log with ``origin`` relative to the snapshot: KEPT, REPLACED or ADDED."""
        return (
            self.log.read()
            .filter(~F.col("is_purged"))
            .drop("change_id", "is_purged", "id_range")
        )

    def _ranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("id_range", int_divide("log_id", self._range_width))

    @cached_property
    def _range_width(self) -> int:
        return self.layout.read("id_ranges").first()["width"]
