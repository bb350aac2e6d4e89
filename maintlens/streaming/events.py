"""Streaming jobs over the engine event feed, which may contain late and duplicate events.

Each job first appends its events to a table deduplicated by ``event_id``. Duplicates have the same event
time, so the table is partitioned by day and deduplication scans only the partitions present in the batch.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maintlens.functions.basics import is_true, int_divide
from maintlens.functions.timing import elapsed_ms, interval
from maintlens.operators.joins import skew_join
from maintlens.sources.store import AppendTable, KeyedTable
from maintlens.streaming.job import StreamJob
from maintlens.traces.capture import (
    filter_captured_events,
    is_watched_long_wait,
    micros_to_millis,
    with_wait_types,
)
from maintlens.traces.statements import (
    STATEMENT_KEYS,
    find_nearest_completions,
    statement_events,
)

_CAPTURED_SCHEMA = """
    event_id bigint, server string, event_name string, event_time timestamp_ntz, session_id bigint,
    database_name string, duration_ms bigint, cpu_ms bigint, logical_reads bigint, wait_type string,
    sql_text string
"""
_WAITS_SCHEMA = "event_id bigint, server string, wait_type string, event_time timestamp_ntz, duration_us bigint"
_WINDOWS_SCHEMA = """
    server string, wait_type string, window_start timestamp_ntz, wait_count bigint, total_us bigint, max_us bigint
"""
_STATEMENTS_SCHEMA = """
    event_id bigint, server string, session_id bigint, statement string, event_time timestamp_ntz, is_start boolean
"""
_PAIRS_SCHEMA = """
    start_event_id bigint, server string, start_time timestamp_ntz, end_event_id bigint, duration_ms bigint,
    status string, day date
"""

_WINDOW_KEY = ["server", "wait_type", "window_start"]


class _EventJob(StreamJob):
    def __init__(self, spark: SparkSession, output_dir: str, schema_ddl: str):
        super().__init__(output_dir)
        self.events = AppendTable(
            spark,
            f"{self.output_dir}/events",
            StructType.fromDDL(f"{schema_ddl}, day date"),
            "day",
        )

    @abstractmethod
    def _wanted(self, events: DataFrame) -> DataFrame:
        """Return the events relevant to this job."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_with_day = self._wanted(stream).withColumn(
            "day", F.col("event_time").cast("date")
        )
        return events_with_day.select(*self.events.schema.names)

    def apply(self, batch: DataFrame) -> None:
        self.events.append_unseen(batch.distinct(), ["event_id"])


class TraceCapture(_EventJob):
    """Stores the events that pass the capture rules."""

    def __init__(self, servers: DataFrame, wait_type_map: DataFrame, output_dir: str):
        super().__init__(servers.sparkSession, output_dir, _CAPTURED_SCHEMA)
        self.servers = servers
        self.code_tables = wait_type_map

    def _wanted(self, events: DataFrame) -> DataFrame:
        return filter_captured_events(events, self.servers, self.code_tables)

    def read(self) -> DataFrame:
        return self.events.read().drop("day")


class WaitWindows(_EventJob):
    """Aggregates long waits by server, wait type and tumbling event-time window, including late events."""

    def __init__(
        self,
        servers: DataFrame,
        wait_type_map: DataFrame,
        output_dir: str,
        window_size: timedelta = timedelta(hours=1),
    ):
        spark = servers.sparkSession
        super().__init__(spark, output_dir, _WAITS_SCHEMA)
        self.servers = servers
        self.code_tables = wait_type_map
        self.seconds = int(window_size.total_seconds())
        path = f"{self.output_dir}/windows_of_{self.seconds}s"
        self.windows = KeyedTable(
            spark, path, StructType.fromDDL(_WINDOWS_SCHEMA), _WINDOW_KEY
        )

    def _wanted(self, events: DataFrame) -> DataFrame:
        return with_wait_types(events, self.servers, self.code_tables).filter(
            is_watched_long_wait()
        )

    def apply(self, batch: DataFrame) -> None:
        super().apply(batch)
        self.windows.catch_up(self.events, self._as_windows, self._add_up)

    def read(self) -> DataFrame:
        return self.windows.read().select(
            *_WINDOW_KEY,
            "wait_count",
            micros_to_millis("total_us").alias("total_duration_ms"),
            micros_to_millis(int_divide("total_us", F.col("wait_count"))).alias(
                "avg_duration_ms"
            ),
            micros_to_millis("max_us").alias("max_duration_ms"),
        )

    def _as_windows(self, waits: DataFrame) -> DataFrame:
        return waits.withColumns(
            {
                "window_start": F.window("event_time", f"{self.seconds} seconds")[
                    "start"
                ],
                "wait_count": F.lit(1),
                "total_us": F.col("duration_us"),
                "max_us": F.col("duration_us"),
            }
        )

    @staticmethod
    def _add_up(windows: DataFrame) -> DataFrame:
        return windows.groupBy(*_WINDOW_KEY).agg(
            F.sum("wait_count").alias("wait_count"),
            F.sum("total_us").alias("total_us"),
            F.max("max_us").alias("max_us"),
        )


class StatementPairing(_EventJob):
    """Maintains one row per statement start, with its earliest completion within ``max_duration``.

    A start with no completion is written immediately as UNMATCHED. Its row is updated whenever a
    completion closer to the start arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_duration: timedelta = timedelta(hours=5),
    ):
        super().__init__(spark, output_dir, _STATEMENTS_SCHEMA)
        self.max_duration = max_duration
        path = f"{self.output_dir}/pairs"
        self.pairs = KeyedTable(
            spark, path, StructType.fromDDL(_PAIRS_SCHEMA), ["start_event_id"], "day"
        )

    def _wanted(self, events: DataFrame) -> DataFrame:
        return statement_events(events)

    def apply(self, batch: DataFrame) -> None:
        super().apply(batch)
        self.pairs.catch_up(self.events, self._pair_anew)

    def read(self) -> DataFrame:
        return self.pairs.read().drop("day")

    def _pair_anew(self, new_events: DataFrame) -> DataFrame:
        """Recompute pairs for the affected starts: those at or up to ``max_duration`` before a new event.

        Time ranges are computed per statement and day. A single range covering all of a statement's new events
        would include starts whose completions are in partitions far from any new event, which are not read.
        """
        max_interval = interval(self.max_duration)
        # A struct join key is null-safe, so rows with a null session_id still match.
        join_key = F.struct(*STATEMENT_KEYS)
        earliest = F.col("event_time") - max_interval
        latest = F.col("event_time") + max_interval
        time_ranges = (
            new_events.withColumn(
                "day", F.explode(F.sequence(earliest.cast("date"), latest.cast("date")))
            )
            .groupBy(join_key.alias("key"), "day")
            .agg(
                F.min(earliest).alias("first_start"),
                F.max("event_time").alias("last_start"),
            )
        )
        candidates = skew_join(
            self.events.read_partitions(time_ranges).withColumn("key", join_key),
            time_ranges,
            ["key", "day"],
        )
        candidates = candidates.filter(
            F.col("event_time").between(
                F.col("first_start"), F.col("last_start") + max_interval
            )
        )
        starts = find_nearest_completions(candidates.drop("key")).filter(
            F.col("event_time") <= F.col("last_start")
        )
        is_completed = is_true(
            F.col("nearest.event_time") <= F.col("event_time") + max_interval
        )
        return starts.select(
            F.col("event_id").alias("start_event_id"),
            "server",
            F.col("event_time").alias("start_time"),
            F.when(is_completed, F.col("nearest.event_id")).alias("end_event_id"),
            F.when(is_completed, elapsed_ms("event_time", "nearest.event_time")).alias(
                "duration_ms"
            ),
            F.when(is_completed, "COMPLETED").otherwise("UNMATCHED").alias("status"),
            "day",
        )
