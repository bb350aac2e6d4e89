"""Skew-resistant row numbers, running totals and look-backs within groups of any size.

A window partitioned by server sends all of the busiest server's rows through one task. This module
range-partitions by group keys *and* sort order instead, so a large group can span multiple partitions
(slices). Each partition is scanned independently, then merged with a carry: the aggregate of the group's
preceding partitions. Only a partition's first and last groups can extend into another partition, so there
are at most two carries per partition, regardless of the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, to_column, is_true, or_zero
from maintlens.workspace import materialize

POSITION_COLUMN = "_place"

# monotonically_increasing_id stores the partition ID above its lowest 33 bits.
_SLICE_SHIFT = 33

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _Aggregator:
    """An associative aggregate, defined by a window function, a per-partition aggregate and a merge function."""

    in_window: Callable[[Column], Column]
    over_slice: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


_SUM = _Aggregator(F.sum, F.sum, lambda carry, local: or_zero(carry) + or_zero(local))
_MAX = _Aggregator(F.max, F.max, F.greatest)
_LAST = _Aggregator(
    lambda value: F.last(value, ignorenulls=True),
    lambda value: F.max_by(value, F.when(value.isNotNull(), F.col(POSITION_COLUMN))),
    lambda carry, local: F.coalesce(local, carry),
)


@dataclass(frozen=True)
class Measure:
    """A window aggregate computed for each row within its group. See the factory functions below."""

    fold: _Aggregator
    value: Column
    frame: tuple[int, int]
    backwards: bool = False

    def window(
        self, keys: Sequence[str], order_by: str, frame: tuple[int, int]
    ) -> WindowSpec:
        """Build a window spec sorted in this measure's direction."""
        return (
            Window.partitionBy(*keys)
            .orderBy(F.desc(order_by) if self.backwards else order_by)
            .rowsBetween(*frame)
        )


def running_sum(value: ColumnOrName) -> Measure:
    """Sum the values up to and including the current row."""
    return Measure(_SUM, to_column(value), _CUMULATIVE_FRAME)


def preceding_sum(value: ColumnOrName) -> Measure:
    """Sum the values of the preceding rows, returning 0 for the first row."""
    return Measure(_SUM, to_column(value), _PRECEDING_FRAME)


def running_count_if(condition: ColumnOrName) -> Measure:
    """Count the rows that satisfy ``condition``, up to and including the current row."""
    return running_sum(is_true(condition).cast("int"))


def row_number() -> Measure:
    """Number the rows of each group, starting at 1."""
    return running_sum(F.lit(1))


def recency() -> Measure:
    """Number the rows of each group in reverse, so that the last row is 1."""
    return Measure(_SUM, F.lit(1), _CUMULATIVE_FRAME, backwards=True)


def group_sum(value: ColumnOrName) -> Measure:
    """Sum the values over the whole group."""
    return Measure(_SUM, to_column(value), _UNBOUNDED_FRAME)


def group_size() -> Measure:
    """Count the rows in the whole group."""
    return group_sum(F.lit(1))


def preceding_max(value: ColumnOrName) -> Measure:
    """Take the maximum value over the preceding rows."""
    return Measure(_MAX, to_column(value), _PRECEDING_FRAME)


def forward_fill(value: ColumnOrName) -> Measure:
    """Take the last non-null value up to and including the current row."""
    return Measure(_LAST, to_column(value), _CUMULATIVE_FRAME)


def previous_non_null(value: ColumnOrName) -> Measure:
    """Take the last non-null value before the current row."""
    return Measure(_LAST, to_column(value), _PRECEDING_FRAME)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted once for repeated scans. ``POSITION_COLUMN`` is unique and encodes the sort order."""

    rows: DataFrame
    keys: tuple[str, ...]
    slices: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Sort the rows. Ties stay in one partition, so ``order_by`` should end with a unique tiebreaker.

        Checkpointing fixes the sampled range boundaries, so downstream reads and retries see the same positions.
        """
        sorted_df = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        indexed_df = materialize(
            sorted_df.withColumn(POSITION_COLUMN, F.monotonically_increasing_id())
        )
        return cls(indexed_df, tuple(keys), indexed_df.rdd.getNumPartitions())

    def having_rows(self, rows: DataFrame) -> "OrderedGroups":
        """Reuse this ordering for a subset of the rows, or for the same rows with additional columns."""
        return replace(self, rows=rows)

    def scan(self, **measures: Measure) -> "OrderedGroups":
        """Add one column per measure."""
        partitioned = self.rows.withColumn(
            "_slice", F.shiftright(POSITION_COLUMN, _SLICE_SHIFT)
        )
        is_single_partition = self.slices <= 1
        source = (
            partitioned
            if is_single_partition
            else self._with_carries(partitioned, measures)
        )
        measure_cols = []
        for name, measure in measures.items():
            window = measure.window(
                ["_slice", *self.keys], POSITION_COLUMN, measure.frame
            )
            local = measure.fold.in_window(measure.value).over(window)
            carry = F.lit(None) if is_single_partition else F.col(f"_carried_{name}")
            if measure.frame == _UNBOUNDED_FRAME:
                local = F.when(carry.isNull(), local)
            measure_cols.append(measure.fold.merge(carry, local).alias(name))
        return self.having_rows(source.select(*self.rows.columns, *measure_cols))

    def result(self) -> DataFrame:
        """Return the rows with all added columns, dropping the internal position column."""
        return self.rows.drop(POSITION_COLUMN)

    def _with_carries(
        self, partitioned: DataFrame, measures: dict[str, Measure]
    ) -> DataFrame:
        """Add each measure's aggregate over the group's preceding partitions (all of them for unbounded frames)."""
        # Wrap the keys in a struct to make the join null-safe.
        grouped = partitioned.withColumn("_group", F.struct(*self.keys, F.lit(0)))
        subtotals = grouped.groupBy("_group", "_slice").agg(
            *[
                measure.fold.over_slice(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
        carry_cols = [
            measure.fold.in_window(F.col(name))
            .over(
                measure.window(
                    ["_group"],
                    "_slice",
                    (
                        _UNBOUNDED_FRAME
                        if measure.frame == _UNBOUNDED_FRAME
                        else _PRECEDING_FRAME
                    ),
                )
            )
            .alias(f"_carried_{name}")
            for name, measure in measures.items()
        ]
        partition_count = (
            F.count("*").over(Window.partitionBy("_group")).alias("_parts")
        )
        carries = subtotals.select(
            "_group", "_slice", partition_count, *carry_cols
        ).filter("_parts > 1")
        return grouped.join(F.broadcast(carries), ["_group", "_slice"], "left")


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed within each group in the given order."""
    return OrderedGroups.of(rows, keys, order_by).scan(**measures).result()


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    return scan(rows, keys, order_by, **{name: row_number()})
