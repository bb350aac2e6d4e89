"""Per-group top-N and aggregate operators that reduce data map-side before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import with_row_number
from maintlens.workspace import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    For small ``n``, Spark applies a window group limit in each map task, so only the local top rows are
    shuffled. Above the threshold for that optimization, rows are numbered across range partitions instead.
    """
    if n > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return with_row_number(rows, keys, order_by, rank_col).filter(
            F.col(rank_col) <= n
        )
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n(rows, keys, order_by, 1, "_rank").drop("_rank")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without sending a whole group through one window task."""
    rows = materialize(rows)
    group_totals = rows.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return skew_join(rows, group_totals, keys, "left").select(
        *rows.columns, *aggregates
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
