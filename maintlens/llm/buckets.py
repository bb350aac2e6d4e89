"""Candidate pair generation within buckets, without enumerating every pair in a bucket.

The near-duplicate operators first compare each bucket member with the bucket's leader only, which connects a group
of duplicates of any size in linear time. Pairs already in the same connected component can then be pruned, as can
members with too little overlap with other components. ``crossing_pairs`` compares the rest in tiles of bounded size.
"""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, to_column
from maintlens.operators.joins import skew_join

TILE_SIZE = 1024


def assign_block(
    node: ColumnOrName, member_count: ColumnOrName, block_size: int
) -> Column:
    """Return a node's block index when ``member_count`` nodes are hashed into blocks of about ``block_size``."""
    return F.pmod(F.xxhash64(node), F.ceil(to_column(member_count) / block_size))


def explode_blocks(member_count: ColumnOrName, block_size: int) -> Column:
    """Generate one row for each block index that ``assign_block`` can return."""
    return F.explode(
        F.sequence(F.lit(0), F.ceil(to_column(member_count) / block_size) - 1)
    )


def filter_shared_across_components(df: DataFrame, value_col: str) -> DataFrame:
    """Keep rows whose value occurs in multiple components, adding the row count per value as ``holders``."""
    spans_components = (F.min("component") != F.max("component")).alias("spans")
    shared_df = (
        df.groupBy(value_col)
        .agg(F.count("*").alias("holders"), spans_components)
        .filter("spans")
        .drop("spans")
    )
    return skew_join(df, shared_df, [value_col])


def crossing_pairs(
    members_df: DataFrame, pair_filter: Column, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return distinct cross-component pairs (``node``, ``other``) that share a bucket and satisfy ``pair_filter``.

    ``members_df`` must contain ``bucket``, ``node``, ``component`` and any columns used by ``pair_filter``, which
    references the two members as the structs ``a`` and ``b``. Members of a bucket's largest component are never
    joined to each other.
    """
    component_counts_df = members_df.groupBy("bucket", "component").count()
    bucket_stats_df = component_counts_df.groupBy("bucket").agg(
        F.sum("count").alias("total"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max(F.struct("count", "component"))["component"].alias("largest"),
    )
    members_with_stats_df = skew_join(
        members_df, bucket_stats_df.filter("outsiders > 0"), ["bucket"]
    )
    is_outside_largest = F.col("component") != F.col("largest")
    member_struct = F.struct(
        *members_df.drop("bucket").columns, is_outside_largest.alias("outside")
    )
    left_df = members_with_stats_df.filter(is_outside_largest).select(
        "bucket",
        assign_block("node", "outsiders", tile_side).alias("down"),
        explode_blocks("total", tile_side).alias("across"),
        member_struct.alias("a"),
    )
    right_df = members_with_stats_df.select(
        "bucket",
        explode_blocks("outsiders", tile_side).alias("down"),
        assign_block("node", "total", tile_side).alias("across"),
        member_struct.alias("b"),
    )
    is_cross_component = F.expr("NOT b.outside OR a.component < b.component")
    pairs_df = left_df.join(right_df, ["bucket", "down", "across"]).filter(
        is_cross_component & pair_filter
    )
    return pairs_df.select("a.node", F.col("b.node").alias("other")).distinct()


def parity_sketch(hashes: np.ndarray, num_words: int) -> np.ndarray:
    """Build a parity sketch of ``num_words`` 64-bit words, in which each hash flips one bit.

    Shared elements cancel out, so the Hamming distance between two sketches is a lower bound on the size of the
    symmetric difference of their inputs.
    """
    bit_indices = (hashes >> np.uint64(32)).astype(np.int64) % (64 * num_words)
    return np.packbits(np.bincount(bit_indices, minlength=64 * num_words) & 1).view(
        np.int64
    )


def sketch_distance(left_col: str, right_col: str, num_words: int) -> Column:
    """Return the Hamming distance between two sketches.

    The sum is unrolled because a higher-order function would fall back from codegen to interpreted evaluation.
    """
    return reduce(
        add,
        [
            F.expr(f"bit_count({left_col}[{i}] ^ {right_col}[{i}])")
            for i in range(num_words)
        ],
    )
