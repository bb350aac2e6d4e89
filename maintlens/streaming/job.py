"""Base class for streaming jobs.

Rows can arrive hours or weeks late and must not be dropped, which rules out watermarks. Without eviction,
executor state stores would grow unbounded, so each job persists its state in its own tables and a
micro-batch writes only changed rows. Applying batches is idempotent and order-independent, so a job can be
stopped at any point and resumed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Incrementally updates the tables under ``output_dir``, which also holds the stream's checkpoint."""

    def __init__(self, output_dir: str):
        self.output_dir = str(output_dir).rstrip("/")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations in the streaming plan, so filters are pushed down to the scan."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Merge one micro-batch of prepared rows into the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"15 minutes"``), or ``availableNow`` if unset."""
        writer = self.prepare(stream).writeStream.foreachBatch(
            lambda batch, _: self.apply(batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.output_dir}/progress"
        ).start()

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Run the query until it terminates and return the result."""
        self.start(stream, every).awaitTermination()
        return self.read()
