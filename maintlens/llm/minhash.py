"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document has two small collections of
half keys, and every (left, right) pair is the key for one table: 2 x 20 half keys of 4 minhashes give 400 tables
of 8 from 160 minhashes instead of 3,200 (Andoni and Indyk 2006; Christiani 2019). Candidate pairs that collide in
a table are verified against their full shingle sets. Shingles are stored as 64-bit hashes.

The first pass compares texts with their bucket leaders. The second searches all tables for cross-component pairs.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from operator import and_

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.llm.buckets import (
    crossing_pairs,
    filter_shared_across_components,
    parity_sketch,
    sketch_distance,
)
from maintlens.llm.components import (
    connected_components,
    with_component_ids,
    with_components,
)
from maintlens.llm.rows import (
    join_results,
    content_hash,
    has_words,
    unique_column_name,
    encode_utf8,
)
from maintlens.llm.scratch import Scratch, keep
from maintlens.llm.workers import apply_row_udf
from maintlens.operators.groups import top_n
from maintlens.operators.joins import skew_join

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024
_SKETCH_WORDS = 32

# Highly similar texts collide in most tables, so a few diagonals of the table grid are enough to connect them.
_LEADER_DIAGONALS = 4


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. The number of half keys is chosen so that a pair exactly at the threshold has a false negative
    probability of at most ``miss_rate``; the probability is much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes_per_half: int = 4
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1.")

    @property
    def halves(self) -> int:
        """Number of half keys per side. The number of hash tables is the square of this."""
        mismatch_prob = 1 - self.threshold**self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def reached(self, intersection_size: Column, union_size: Column) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size.cast("bigint") * ratio.denominator
            >= union_size * ratio.numerator
        )

    def shingles(self, data: bytes) -> np.ndarray:
        """Return a text's sorted, distinct shingle hashes. A text shorter than ``shingle_words`` is one shingle."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, data.lower().split()), np.uint64
        )
        if not len(words):
            return words
        width = min(self.shingle_words, len(words))
        hashes = np.sort(
            _combine_hashes(
                [
                    words[offset : len(words) - width + 1 + offset]
                    for offset in range(width)
                ]
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, data: bytes) -> tuple[int, np.ndarray | None]:
        """Return a text's distinct shingle count and its half keys, left side first."""
        shingles = self.shingles(data)
        if not len(shingles):
            return 0, None
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        batches = (
            values[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
        )
        minhashes = reduce(
            np.minimum, ((self._permutations * batch).min(axis=1) for batch in batches)
        )
        positions = np.arange(2 * self.halves, dtype=np.uint64)
        return len(shingles), _combine_hashes(
            [positions, *minhashes.reshape(self.hashes_per_half, -1)]
        ).view(np.int64)

    def full_set(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's shingle hashes and their parity sketch."""
        shingles = self.shingles(data)
        return shingles.view(np.int64), parity_sketch(shingles, _SKETCH_WORDS)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit values."""
        num_hashes = 2 * self.halves * self.hashes_per_half
        return np.array(
            [
                [xxhash.xxh32_intdigest(b"minhash", seed) | 1]
                for seed in range(num_hashes)
            ],
            np.uint32,
        )


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into order-dependent hashes."""
    hashes = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ part) * _HASH_MULTIPLIER
    return hashes


def mark_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum ``doc_id``) and ``kept`` to every row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts are never truncated. A null, empty
    or blank text has no shingles and matches nothing. ``kept`` is true when ``doc_id`` equals ``component_id``,
    so duplicate rows get the same result. Null ids sort last, and rows with the same id but different texts are
    separate documents. Other columns pass through unless their names collide with the three added columns.
    Empty input returns an empty DataFrame.
    """

    def build_result_columns(cluster: Column) -> dict[str, Column]:
        component_id = F.when(cluster.isNotNull(), cluster["component_id"]).otherwise(
            F.col("doc_id")
        )
        return {
            "n_shingles": F.coalesce(cluster["size"], F.lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("doc_id")),
        }

    return join_results(
        docs,
        content_hash(encode_utf8("text")),
        _cluster_texts(docs, config),
        build_result_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the lowest ``doc_id``, even with null ids or duplicate rows.

    Rows without words belong to no cluster and are all retained. The schema is unchanged.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    canonical_keys = (
        _cluster_texts(docs, config).filter("leads").select(F.col("key").alias(key_col))
    )
    deduped = top_n(
        docs.withColumn(key_col, content_hash(encode_utf8("text"))),
        [key_col],
        [F.asc_nulls_last("doc_id")],
        1,
        rank_col,
    )
    return (
        deduped.join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
        .union(docs.filter(~has_words("text")))
    )


def _cluster_texts(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``key``, shingle set ``size``, ``component_id`` and the ``leads`` flag per distinct non-blank text."""
    texts = docs.select("doc_id", encode_utf8("text").alias("data")).withColumn(
        "key", content_hash("data")
    )
    with Scratch(docs.sparkSession, "minhash") as scratch:
        nodes = scratch.stage(_compute_signatures(texts, config))
        colliding = _find_shared_halves(
            nodes.withColumn("component", F.col("node")), config
        )
        candidates = scratch.stage(
            _with_shingle_sets(
                scratch.stage(nodes.join(colliding, "node")), texts, config
            )
        )

        leader_edges = _verify_pairs(
            _generate_leader_pairs(candidates, config), candidates, config
        )
        components = connected_components(leader_edges, scratch)
        unresolved = _find_unresolved_nodes(
            with_components(candidates, components), config, scratch
        )
        remaining_edges = _verify_pairs(
            _generate_remaining_pairs(unresolved, config, scratch), candidates, config
        )
        components = connected_components(components.union(remaining_edges), scratch)

        clusters = with_component_ids(nodes.drop("halves"), components)
        return keep(
            clusters.select("key", "size", "component_id", "leads"), "near-duplicates"
        )


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return a signature and node id per distinct non-blank text. Exact duplicates are combined map-side."""
    signature = apply_row_udf(
        config.signature, "struct<size: bigint, halves: array<bigint>>", "data"
    )
    signatures = texts.select("doc_id", "key", F.inline(F.array(signature))).filter(
        "size > 0"
    )
    nodes = signatures.groupBy("key", "size", "halves").agg(
        F.min("doc_id").alias("first_id")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _find_shared_halves(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return nodes that share both a left and a right half key with other components, with collision counts.

    No other node can collide with another component in any table, so its table keys need not be generated.
    """
    half_keys = nodes.select(
        "node", "component", F.posexplode("halves").alias("place", "half")
    )
    is_left = F.col("place") < config.halves
    shared = filter_shared_across_components(half_keys, "half").groupBy("node")
    shared = shared.agg(
        F.sum("holders").alias("popularity"),
        (F.bool_or(is_left) & F.bool_or(~is_left)).alias("both"),
    )
    return shared.filter("both").drop("both")


def _with_shingle_sets(
    candidates: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    shingle_set = apply_row_udf(
        config.full_set,
        "struct<shingles: array<bigint>, sketch: array<bigint>>",
        "data",
    )
    distinct_texts = texts.select("key", "data").dropDuplicates(["key"])
    return (
        candidates.join(distinct_texts, "key")
        .select("*", F.inline(F.array(shingle_set)))
        .drop("key", "first_id", "data")
    )


def _generate_leader_pairs(candidates: DataFrame, config: MinHashConfig) -> DataFrame:
    """Pair each node with its bucket leader in every table on the first diagonals of the table grid.

    The leader is the member whose half keys collide most often. Among edited copies of a text, that is the one
    closest to the original, so it matches most of the others and is the leader of most of their buckets.
    """
    num_halves = config.halves
    half_keys = F.col("halves")
    table_keys = [
        F.xxhash64(
            half_keys[left], half_keys[num_halves + (left + diagonal) % num_halves]
        )
        for left in range(num_halves)
        for diagonal in range(min(num_halves, _LEADER_DIAGONALS))
    ]
    members = candidates.select(
        "node", "popularity", F.explode(F.array(*table_keys)).alias("table_key")
    )
    # The fractional hash term breaks ties consistently across tables.
    score = F.col("popularity") + F.hash("node") / 2.0**33
    leaders = members.groupBy("table_key").agg(
        F.max_by("node", score).alias("other"), F.count("*").alias("members")
    )
    pairs = skew_join(members, leaders.filter("members > 1"), ["table_key"])
    return pairs.filter("node <> other").select("node", "other").distinct()


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity. The leader's set is joined last to avoid shuffling it per pair."""
    sets = candidates.select("node", "size", "shingles")
    joined = skew_join(
        skew_join(pairs, sets, ["node"]),
        sets.toDF("other", "other_size", "others"),
        ["other"],
    )
    overlaps = joined.withColumn(
        "common", F.explode(F.array(F.size(F.array_intersect("shingles", "others"))))
    )
    is_match = config.reached(F.col("common"), F.expr("size + other_size - common"))
    return overlaps.filter(is_match).select("node", "other")


def _find_unresolved_nodes(
    labelled_nodes: DataFrame, config: MinHashConfig, scratch: Scratch
) -> DataFrame:
    """Return nodes that could still match a node in another component.

    ``elsewhere`` counts a node's shingles that occur in other components, an upper bound on its overlap with them.
    This prunes buckets of unrelated documents that share a widely quoted passage, in linear time and losslessly.
    """
    colliding = _find_shared_halves(
        labelled_nodes.select("node", "component", "halves"), config
    )
    nodes = scratch.stage(
        labelled_nodes.join(colliding, "node", "left_semi").drop("popularity")
    )
    shingles = nodes.select("node", "component", F.explode("shingles").alias("shingle"))
    counts = (
        filter_shared_across_components(shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("elsewhere"))
    )
    nodes_with_counts = nodes.drop("shingles").join(counts, "node")
    return scratch.stage(
        nodes_with_counts.filter(config.reached(F.col("elsewhere"), F.col("size")))
    )


def _generate_remaining_pairs(
    unresolved: DataFrame, config: MinHashConfig, scratch: Scratch
) -> DataFrame:
    """Return all cross-component pairs that share a table key and are not pruned by an exact bound.

    Tables with the same left half key are searched together. Each pair is emitted for its first matching left key.
    """
    num_halves = config.halves
    members = unresolved.select(
        "*", F.posexplode(F.slice("halves", 1, num_halves)).alias("place", "bucket")
    )
    # A member with too little overlap to match even the bucket's smallest set cannot match anything in the bucket.
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    can_match = config.reached(
        F.col("elsewhere"), F.expr("size + smallest - elsewhere")
    )
    members = scratch.stage(
        skew_join(members, min_sizes, ["bucket"]).filter(can_match).drop("smallest")
    )

    total_size = F.col("a.size") + F.col("b.size")
    max_overlap = F.least("a.elsewhere", "b.elsewhere")
    distance = sketch_distance("a.sketch", "b.sketch", _SKETCH_WORDS)
    conditions = [
        config.reached(max_overlap, total_size - max_overlap),
        *[
            F.expr(f"a.place <= {pos} OR a.halves[{pos}] <> b.halves[{pos}]")
            for pos in range(num_halves - 1)
        ],
        distance <= total_size * ((1 - config.threshold) / (1 + config.threshold)) + 1,
        F.arrays_overlap(
            F.slice("a.halves", num_halves + 1, num_halves),
            F.slice("b.halves", num_halves + 1, num_halves),
        ),
    ]
    return crossing_pairs(members, reduce(and_, conditions))
