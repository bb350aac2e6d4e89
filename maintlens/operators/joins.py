"""Skew-resistant joins that spread hot keys across tasks and avoid per-key Cartesian products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, to_column
from maintlens.functions.timing import epoch_us

# Cell widths of the time grids, as powers of two in microseconds: 4 s, 67 s, 18 min, 5 h, 3 d, 51 d, unbounded.
_GRID_BITS = (22, 26, 30, 34, 38, 42, 63)

_SIEVE_BUCKETS = 1 << 20


def skew_join(
    large_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split the hot keys of ``large_df``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A join with a per-key aggregate, or one that feeds an aggregate
    on its keys, violates these conditions. Adding a hash of the keys as an extra join key forces
    dedicated shuffles. A side that turns out to be small is still broadcast.
    """
    key_hash = F.hash(*keys)
    return (
        large_df.withColumn("_key_hash", key_hash)
        .join(other_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def key_bucket(keys: Sequence[str]) -> Column:
    """Hash the keys into few enough buckets that the distinct buckets of any table can be broadcast."""
    return F.pmod(F.hash(*keys), F.lit(_SIEVE_BUCKETS))


def prefilter_by_keys(
    large_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``large_df``, without shuffling it, to the rows whose keys may occur in ``other_df``.

    Use this to reduce the input of a selective join. False positives are possible; false negatives are not.
    """
    buckets = other_df.select(key_bucket(keys).alias("_bucket")).distinct()
    return large_df.join(
        F.broadcast(buckets), key_bucket(keys) == F.col("_bucket"), "left_semi"
    )


def _cell(timestamp: Column, bits: Column) -> Column:
    return F.call_function("shiftright", epoch_us(timestamp), bits)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: ColumnOrName,
    start: ColumnOrName,
    end: ColumnOrName,
) -> DataFrame:
    """Join each point to every interval that has the same keys and contains it, bounds inclusive.

    Each interval is binned into the finest time grid whose cells are at least as long as the interval, so
    it covers one or two cells regardless of duration. Each point probes one cell per grid.
    This splits hot keys by time and compares a point only with nearby intervals.
    """
    at = to_column(at)
    start = to_column(start)
    end = to_column(end)
    length_us = epoch_us(end) - epoch_us(start)
    grid = F.coalesce(
        *[F.when(length_us <= 1 << bits, bits) for bits in _GRID_BITS[:-1]],
        F.lit(_GRID_BITS[-1])
    )
    binned = (
        intervals.filter(start <= end)
        .withColumn("_grid", grid)
        .withColumn(
            "_cell",
            F.explode(
                F.sequence(_cell(start, F.col("_grid")), _cell(end, F.col("_grid")))
            ),
        )
    )
    probes = points.withColumn("_grid", F.explode(F.lit(list(_GRID_BITS))))
    probes = probes.withColumn("_cell", _cell(at, F.col("_grid")))
    return (
        probes.join(binned, [*keys, "_grid", "_cell"])
        .filter(at.between(start, end))
        .drop("_grid", "_cell")
    )
