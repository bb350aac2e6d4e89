"""Sharding with Hilbert curve clustering on multiple metadata columns.

A lexicographic sort only enables data skipping on the leading column. A Hilbert curve preserves locality in all
dimensions, so each contiguous range has a small bounding box and a filter on any dimension prunes most files.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maintlens.functions.basics import int_divide
from maintlens.llm.rows import unique_column_name, encode_utf8
from maintlens.llm.workers import apply_batch_udf, apply_row_udf
from maintlens.operators import ordered

# Spark readers ignore directories whose names start with an underscore.
_MANIFEST = "_manifest/files"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1

_MAX_RUN_BYTES = 256 << 20

BoundingBox = Mapping[str, tuple[object, object]]


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index from one array of coordinates below ``2 ** bits`` per axis (Skilling 2004)."""
    axes = [np.array(axis, np.int64) for axis in cells]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> bit) & 1
            index = (index << 1) | parity
    return index


def curve_position(df: DataFrame, dimensions: Sequence[str], bits: int = 6) -> Column:
    """Return each row's Hilbert index after binning each dimension into ``2 ** bits`` cells of similar row count.

    Boundaries are exact quantiles over all rows and preserve the order of any sortable type. Nulls go in the
    lowest cell.
    """
    if not (dimensions and 0 < bits <= 10 and bits * len(dimensions) < 64):
        raise ValueError(
            "Give at least one dimension and 1 to 10 bits for each, under 64 bits in all."
        )
    cells = [
        _cell(F.col(name), boundaries)
        for name, boundaries in zip(
            dimensions, _compute_quantile_boundaries(df, dimensions, bits)
        )
    ]
    return apply_batch_udf(partial(_curve_batch, bits=bits), "bigint", *cells)


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    shards: int,
    runs: int | None = None,
    bits: int = 6,
) -> DataFrame:
    """Write ``docs`` in Hilbert order to the new directory ``path`` and return the written data.

    Adds ``curve_index``, ``shard`` (row counts differ by at most one), ``slot`` (zero-based position in the shard)
    and ``run`` (a range partition of the curve, sorted by one task and stored in one directory). No run exceeds
    twice its share of rows or bytes, excluding its last row and that row's duplicates. ``runs`` defaults to the
    number of shuffle partitions, or more if needed to keep each run within 256 MB of text. A manifest records
    per-file min/max statistics for each dimension. ``docs`` is scanned three times and must be deterministic.

    Rows within a cell are sorted by the hash of ``text``, then the hash of ``doc_id``. This spreads a skewed cell
    across runs and keeps identical texts adjacent. Duplicate rows each get their own slot. Nulls and texts of any
    length are written unchanged. The four added columns replace any with the same name; other columns are preserved.
    Some shards are empty if there are fewer rows than shards, and empty input produces an empty manifest.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    key_col = unique_column_name(docs, "key")
    indexed_df = docs.withColumn(
        "curve_index", curve_position(docs, dimensions, bits)
    ).drop("shard", "slot", "run")
    sort_key = F.format_string(
        "%016x%016x%016x", "curve_index", F.xxhash64("text"), F.xxhash64("doc_id")
    )
    sharded_df = _assign_shards(
        indexed_df.withColumn(key_col, sort_key), key_col, shards, runs
    ).drop(key_col)
    sorted_df = sharded_df.sortWithinPartitions("shard", "run", "slot")
    sorted_df.write.parquet(path, partitionBy=["shard", "run"], compression="zstd")
    written_df = spark.read.schema(sharded_df.schema).parquet(path)
    column_stats = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    by_file = written_df.groupBy(
        written_df.metadataColumn("_metadata")["file_path"].alias("file")
    )
    by_file.agg(
        F.count("*").alias("rows"), F.struct(*column_stats).alias("ranges")
    ).write.parquet(f"{path}/{_MANIFEST}")
    return written_df


def files_in_box(spark: SparkSession, path: str, box: BoundingBox) -> DataFrame:
    """Return manifest entries for files that overlap ``box``, which maps dimensions to inclusive (min, max) bounds."""
    predicates = [
        (F.col("ranges")[name]["max"] >= lower)
        & (F.col("ranges")[name]["min"] <= upper)
        for name, (lower, upper) in box.items()
    ]
    return spark.read.parquet(f"{path}/{_MANIFEST}").filter(
        reduce(and_, predicates, F.lit(True))
    )


def read_box(spark: SparkSession, path: str, box: BoundingBox) -> DataFrame:
    """Read the rows within ``box``, using the manifest to prune ``run`` partitions."""
    run_id = F.regexp_extract("file", r"/run=(\d+)/[^/]+$", 1).cast("int")
    run_ids = [
        row[0]
        for row in files_in_box(spark, path, box).select(run_id).distinct().collect()
    ]
    predicates = [F.col(name).between(*bounds) for name, bounds in box.items()]
    return spark.read.parquet(path).filter(
        reduce(and_, predicates, F.col("run").isin(run_ids))
    )


def _curve_batch(*cells: pa.Array, bits: int) -> pa.Array:
    return pa.array(hilbert_index([axis.to_numpy() for axis in cells], bits))


def _compute_quantile_boundaries(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[list[tuple[int, object]]]:
    """Return sorted (cell, min value) pairs for each dimension's non-empty cells. Values are binned by midrank."""
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    exploded_df = (
        df.select(*dimensions)
        .toDF(*value_cols)
        .withColumn("axis", F.explode(F.lit(list(range(len(value_cols))))))
    )
    masked_cols = [
        F.when(F.col("axis") == axis, F.col(name)).alias(name)
        for axis, name in enumerate(value_cols)
    ]
    counts = (
        exploded_df.select("axis", *masked_cols)
        .dropna("all", subset=value_cols)
        .groupBy("axis", *value_cols)
        .count()
    )
    ranked_df = ordered.scan(
        counts,
        ["axis"],
        value_cols,
        before=ordered.preceding_sum("count"),
        total=ordered.group_sum("count"),
    )
    cell = F.expr(f"(2 * before + count) * {1 << bits} div (2 * total)").alias("cell")
    lower_bounds = (
        ranked_df.groupBy("axis", cell)
        .agg(*[F.min(name).alias(name) for name in value_cols])
        .collect()
    )
    return [
        sorted((row.cell, row[name]) for row in lower_bounds if row.axis == axis)
        for axis, name in enumerate(value_cols)
    ]


def _cell(value: Column, boundaries: Sequence[tuple[int, object]]) -> Column:
    """Map a value to its cell with a binary search over the boundaries, built from nested ``when`` expressions."""
    if len(boundaries) <= 1:
        return F.lit(boundaries[0][0] if boundaries else 0)
    mid = len(boundaries) // 2
    return F.when(
        value >= boundaries[mid][1], _cell(value, boundaries[mid:])
    ).otherwise(_cell(value, boundaries[:mid]))


def _plan_runs(df: DataFrame, key_col: str, runs: int | None) -> list[tuple[str, int]]:
    """Return each run's minimum key and row count, in key order. Only keys and sizes are sorted, not full rows.

    Long texts cluster on the curve, so balancing by row count alone would skew byte sizes, and vice versa.
    Runs are therefore balanced on the mean of their row fraction and byte fraction.
    """
    sizes = df.select(
        F.col(key_col).alias("key"), (F.length(encode_utf8("text")) + 1).alias("bytes")
    )
    ranked_df = ordered.scan(
        sizes.groupBy("key").agg(
            F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
        ),
        [],
        ["key"],
        rows_before=ordered.preceding_sum("copies"),
        bytes_before=ordered.preceding_sum("bytes"),
        all_rows=ordered.group_sum("copies"),
        all_bytes=ordered.group_sum("bytes"),
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_runs = runs or F.greatest(
        F.lit(num_partitions), F.ceil(2 * F.col("all_bytes") / _MAX_RUN_BYTES)
    )
    run_id = F.floor(
        F.expr("(rows_before / all_rows + bytes_before / all_bytes) / 2") * num_runs
    )
    run_plan = ranked_df.groupBy(run_id).agg(F.min("key"), F.sum("copies"))
    return sorted((min_key, row_count) for _, min_key, row_count in run_plan.collect())


def _assign_shards(
    df: DataFrame, key_col: str, shards: int, runs: int | None
) -> DataFrame:
    """Add ``run``, ``slot`` and ``shard``, shuffling rows once. Tasks receive only each run's min key and offset."""
    run_plan = _plan_runs(df, key_col, runs)
    min_keys = [min_key for min_key, _ in run_plan]
    *offsets, total_rows = accumulate(
        (row_count for _, row_count in run_plan), initial=0
    )

    def get_run_and_offset(sort_key: str) -> tuple[int, int]:
        run_id = bisect_right(min_keys, sort_key) - 1
        return run_id, offsets[run_id]

    assigned_df = df.select(
        "*",
        F.inline(
            F.array(
                apply_row_udf(
                    get_run_and_offset, "struct<run: int, slot: bigint>", key_col
                )
            )
        ),
    )
    partitioned_df = assigned_df.repartitionById(
        max(1, len(run_plan)), "run"
    ).sortWithinPartitions("curve_index", key_col)
    ranked_df = partitioned_df.withColumn(
        "slot", F.col("slot") + F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    )
    shard = int_divide(F.col("slot") * shards, total_rows)
    slot = F.col("slot") - int_divide(shard * total_rows + shards - 1, shards)
    return ranked_df.withColumns({"shard": shard.cast("int"), "slot": slot})
