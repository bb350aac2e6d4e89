"""Near-duplicate vector detection by cosine similarity, using an inverted multi-index.

Each vector is a resident of one index cell and probes as many nearby cells as the target recall requires.
Probing vectors are compared exactly with a cell's residents in tiles of bounded size. Each tile emits a match count
and one edge per vector instead of all matching pairs. Tiles of consecutive cells are shuffled as one bundle, which
stores each vector only once, even if it appears in several of them.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import is_true, or_zero, int_divide, sum_if
from maintlens.llm.buckets import assign_block, explode_blocks
from maintlens.llm.components import connected_components, with_component_ids
from maintlens.llm.multi_index import MultiIndex, pad_or_truncate, normalize_rows
from maintlens.llm.rows import join_results, content_hash
from maintlens.llm.scratch import Scratch, keep
from maintlens.llm.workers import apply_batch_udf, prepare_workers
from maintlens.operators.joins import skew_join

_logger = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_CODEWORD = 8
_TRIAL_PAIRS = 8192
_BATCH_SIZE = 256
_EPSILON = 1e-9

# Each tile of a bundle is one bit of a 64-bit mask.
_TILES_PER_BUNDLE = 64
_BUNDLE_KEY = ["group", "cells", "core_room", "across", "down"]


@dataclass(frozen=True)
class VectorSearchConfig:
    """Search settings: vectors match at a cosine similarity of at least ``threshold``, with a target ``recall``.

    Codebooks are fitted on at most ``sample_rows`` vectors and sized for ``cell_rows`` vectors per label and cell.
    Recall is measured by comparing ``recall_queries`` sampled vectors against all rows by brute force.
    """

    threshold: float = 0.93
    recall: float = 0.99
    sample_rows: int = 32_768
    recall_queries: int = 512
    cell_rows: int = 16
    tile_side: int = 256

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must lie between 0 and 1.")


def mark_near_duplicate_vectors(
    vectors: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Add ``n_links`` (match count), ``component_id`` (the component's minimum ``vec_id``) and ``kept`` to each row.

    Rows are compared if they have the same non-null ``label`` and the same ``embedding`` length. Every match is
    verified in double precision. Vectors that are null, empty or zero, or contain a null or non-finite element,
    never match. Duplicate rows match each other and get identical results. ``kept`` is true when ``vec_id`` equals
    ``component_id``; null ids sort last. Input columns are preserved unless they share a name with one of these
    three. Empty input produces empty output.
    """
    is_valid = (
        F.isnotnull("label")
        & F.forall("embedding", lambda value: is_true(F.abs(value) < math.inf))
        & F.exists("embedding", lambda value: value != 0)
    )
    join_key = content_hash(F.to_json(F.struct("label", "embedding")))
    group_key = content_hash(F.to_json(F.struct("label", F.size("embedding"))))
    valid_df = vectors.filter(is_valid).select(
        "vec_id", join_key.alias("key"), group_key.alias("group"), "embedding"
    )
    deduped_df = valid_df.groupBy("key", "group").agg(
        F.first("embedding").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    prepare_workers(vectors.sparkSession)
    with Scratch(vectors.sparkSession, "vectors") as scratch:
        nodes = scratch.stage(
            deduped_df.withColumn("node", F.monotonically_increasing_id())
        )
        edges = nodes.selectExpr("node", "node AS other", "copies - 1 AS links")
        if not nodes.isEmpty():
            edges = edges.union(_find_edges(nodes, config, scratch))
        components = connected_components(edges.select("node", "other"), scratch)
        match_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        results = with_component_ids(
            nodes.select("node", "key", "first_id"), components
        ).join(match_counts, "node")
        results = keep(results.select("key", "links", "component_id"), "near-vectors")

    def build_output_columns(result: Column) -> dict[str, Column]:
        component_id = F.when(result.isNotNull(), result["component_id"]).otherwise(
            F.col("vec_id")
        )
        return {
            "n_links": or_zero(result["links"]),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
        }

    return join_results(vectors, join_key, results, build_output_columns)


def _find_edges(
    nodes: DataFrame, config: VectorSearchConfig, scratch: Scratch
) -> DataFrame:
    """Return edges between connected nodes (``node``, ``other``), with a partial match count in ``links``."""
    index, slack = _build_calibrated_index(nodes, config)
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(index)

    def get_probe_cells(vectors: pa.Array) -> pa.Array:
        """Return the cells to probe, own cell first. Lower-numbered cells are skipped so each pair counts once."""
        nearest = broadcast_index.value.nearest_cells(
            _to_matrix(vectors, broadcast_index.value.width), slack
        )
        return pa.array(
            [[cell for cell in cells if cell >= cells[0]] for cells in nearest],
            pa.list_(pa.int64()),
        )

    cells = F.posexplode(
        apply_batch_udf(get_probe_cells, "array<bigint>", "vector")
    ).alias("step", "number")
    probes = nodes.select("node", "group", "copies", cells)
    probes = scratch.stage(
        probes.selectExpr(
            "node", "copies", "struct(group, number) AS cell", "step = 0 AS resident"
        )
    )
    vectors = nodes.select("node", "vector")
    core_probes = scratch.stage(_find_core_probes(probes, vectors, config))
    probes = probes.join(
        core_probes.select("node", "cell", F.lit(True).alias("core")),
        ["node", "cell"],
        "left",
    )
    members = _bundle_tiles(
        _assign_tiles(probes.withColumn("core", is_true("core")), config.tile_side)
    )

    def compare(bundle: pa.Table) -> pa.Table:
        return _compare_bundle(bundle, config.threshold)

    bundles = skew_join(members, vectors, ["node"]).groupBy(_BUNDLE_KEY)
    tile_edges = bundles.applyInArrow(
        compare, "node bigint, other bigint, links bigint"
    )
    return scratch.stage(tile_edges.union(_build_core_edges(core_probes)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return pad_or_truncate(vectors.to_numpy(zero_copy_only=False), dim)


def _build_calibrated_index(
    nodes: DataFrame, config: VectorSearchConfig
) -> tuple[MultiIndex, float]:
    """Fit the index and return it with the search slack needed to reach the target recall.

    The target must be met both on the true matches of sampled queries and on synthetic pairs exactly at the
    threshold. These pairs are the hardest to find and cover cases that the sampled queries may miss.
    """
    group_sizes = nodes.groupBy("group").count()
    total_rows, weighted_mean_size = group_sizes.selectExpr(
        "sum(count)", "sum(double(count) * count) / sum(count)"
    ).first()
    sampled_nodes = nodes.filter(
        F.pmod(F.xxhash64("key"), F.lit(total_rows)) < config.sample_rows
    )
    sampled_nodes = (
        sampled_nodes.orderBy("key")
        .limit(config.sample_rows)
        .select("node", "group", "vector")
        .toArrow()
    )
    dim = max(
        2, int(np.median(sampled_nodes["vector"].combine_chunks().value_lengths()))
    )
    sample = _to_matrix(sampled_nodes["vector"], dim)
    n_codewords = min(
        math.sqrt(weighted_mean_size / config.cell_rows),
        len(sample) / _SAMPLE_ROWS_PER_CODEWORD,
    )
    index = MultiIndex.fit(sample, math.ceil(n_codewords))

    anchors = sample[np.arange(_TRIAL_PAIRS) % len(sample)]
    noise = np.random.default_rng(0).normal(size=anchors.shape) @ _fit_noise_transform(
        sample
    )
    noise = normalize_rows(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    synthetic_neighbours = (
        config.threshold * anchors + math.sqrt(1 - config.threshold**2) * noise
    )
    slack = float(
        np.quantile(index.slack_needed(anchors, synthetic_neighbours), config.recall)
    )

    queries = sampled_nodes.take(
        np.arange(min(config.recall_queries, len(sampled_nodes)))
    )
    compute_slack = partial(
        _compute_required_slack,
        queries=queries,
        index=index,
        threshold=config.threshold,
    )
    required_slack_df = nodes.select("node", "group", "vector").mapInArrow(
        compute_slack, "slack double"
    )
    n_matches, n_found, empirical_slack = required_slack_df.agg(
        F.count("*"),
        F.count_if(F.col("slack") <= slack),
        F.percentile_approx("slack", config.recall),
    ).first()
    _logger.info(
        "A slack of %.4f reaches %d of %d links found by brute force.",
        slack,
        n_found,
        n_matches,
    )
    return index, max(slack, empirical_slack or 0.0) + _EPSILON


def _fit_noise_transform(sample: np.ndarray) -> np.ndarray:
    """Return the Cholesky factor that transforms white noise to have the sample's covariance."""
    covariance = np.cov(sample, rowvar=False, bias=True)
    return np.linalg.cholesky(covariance + _EPSILON * np.eye(len(covariance))).T


def _compute_required_slack(
    batches: Iterator[pa.RecordBatch],
    queries: pa.Table,
    index: MultiIndex,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Compare the queries against all rows by brute force and yield the slack required to find each match."""
    query_matrix = _to_matrix(queries["vector"], index.width)
    detours = index.detours(query_matrix)
    groups = queries["group"].to_numpy()
    nodes = queries["node"].to_numpy()
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            block = batch[start : start + _BATCH_SIZE]
            block_matrix = _to_matrix(block["vector"], index.width)
            query_idx, row_idx = np.nonzero(query_matrix @ block_matrix.T >= threshold)
            is_match = (
                groups[query_idx]
                == block["group"].to_numpy(zero_copy_only=False)[row_idx]
            )
            is_match &= nodes[query_idx] != block["node"].to_numpy()[row_idx]
            slack = sum(
                left[query_idx, right.argmin(axis=1)[row_idx]]
                for left, right in zip(detours, index.detours(block_matrix))
            )
            yield pa.record_batch({"slack": slack[is_match]})


def _find_core_probes(
    probes: DataFrame, vectors: DataFrame, config: VectorSearchConfig
) -> DataFrame:
    """Return the probes of oversized cells that are within half the threshold angle of the residents' centroid.

    By the triangle inequality these all match each other, so large near-duplicate clusters can be counted without
    pairwise comparison.
    """
    oversized_cells = (
        probes.filter("resident")
        .groupBy("cell")
        .count()
        .filter(F.col("count") > config.tile_side)
    )
    candidates = skew_join(
        skew_join(probes, oversized_cells.select("cell"), ["cell"], "left_semi"),
        vectors,
        ["node"],
    )
    values = candidates.filter("resident").select(
        "cell", F.posexplode("vector").alias("place", "value")
    )
    means = (
        values.groupBy("cell", "place")
        .agg(F.avg("value").alias("mean"))
        .groupBy("cell")
    )
    centres = means.agg(
        F.sort_array(F.collect_list(F.struct("place", "mean")))["mean"].alias("centre")
    )
    is_core = (
        apply_batch_udf(_cosine_similarities, "double", "vector", "centre")
        >= math.sqrt((1 + config.threshold) / 2) + _EPSILON
    )
    return (
        skew_join(candidates, centres, ["cell"]).filter(is_core).select(*probes.columns)
    )


def _cosine_similarities(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    """Compute row-wise cosine similarity. A zero or overflowed centroid gives a similarity of 0."""
    dim = int(vectors.value_lengths().to_numpy().max())
    with np.errstate(invalid="ignore"):
        return pa.array(
            np.nan_to_num(
                (_to_matrix(vectors, dim) * _to_matrix(centres, dim)).sum(axis=1)
            )
        )


def _build_core_edges(core_probes: DataFrame) -> DataFrame:
    cell_totals = core_probes.groupBy("cell").agg(
        F.sum("copies").alias("present"),
        sum_if("resident", "copies").alias("residents"),
        F.min(F.when(F.col("resident"), F.col("node"))).alias("other"),
    )
    joined_df = skew_join(core_probes, cell_totals.filter("residents > 0"), ["cell"])
    return joined_df.selectExpr(
        "node", "other", "IF(resident, present - copies, residents) AS links"
    )


def _assign_tiles(probes: DataFrame, tile_side: int) -> DataFrame:
    """Assign every probe to tiles on the query side, and residents also on the indexed (``host``) side.

    ``core_room`` splits each cell into two partitions: core residents are compared with non-core probes only, and
    the remaining residents are compared with all probes.
    """
    roles = probes.selectExpr(
        "*", "stack(3, false, false, false, true, true, core) AS (host, core_room)"
    )
    roles = roles.filter("IF(host, resident, NOT (core AND core_room))")
    partition_sizes = roles.groupBy("cell", "core_room").agg(
        F.count_if("host").alias("hosts"), F.count("*").alias("present")
    )
    partition_sizes = partition_sizes.withColumn(
        "guests", F.expr("present - hosts")
    ).filter("hosts > 0 AND guests > 0")
    assignments = skew_join(roles, partition_sizes, ["cell", "core_room"])
    own_block = assign_block("node", F.expr("IF(host, hosts, guests)"), tile_side)
    assignments = assignments.withColumn(
        "facing", explode_blocks(F.expr("IF(host, guests, hosts)"), tile_side)
    ).withColumn("own", own_block)
    tile_key = [
        "cell.*",
        "core_room",
        "IF(host, own, facing) AS across",
        "IF(host, facing, own) AS down",
    ]
    return assignments.selectExpr(*tile_key, "node", "copies", "host", "resident")


def _bundle_tiles(tiles: DataFrame) -> DataFrame:
    """Aggregate tile membership into ``host``, ``guest`` and ``resident`` bitmasks per bundle and node."""
    tile_bit = F.expr(f"shiftleft(1L, int(number % {_TILES_PER_BUNDLE}))")
    roles = {
        "host": F.col("host"),
        "guest": ~F.col("host"),
        "resident": F.col("resident"),
    }
    members = tiles.withColumn(
        "cells", int_divide("number", _TILES_PER_BUNDLE)
    ).groupBy(*_BUNDLE_KEY, "node", "copies")
    return members.agg(
        *[
            F.bit_or(F.when(cond, tile_bit).otherwise(0)).alias(role)
            for role, cond in roles.items()
        ]
    )


def _compare_bundle(bundle: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector's match count and smallest connected node within each tile."""
    nodes, copies, indexed_mask, query_mask, resident_mask = (
        bundle[name].to_numpy()
        for name in ("node", "copies", "host", "guest", "resident")
    )
    vectors = (
        bundle["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    edges = [np.empty((3, 0), np.int64)]
    # A vector is only indexed in its own cell, so each of these masks identifies a single tile.
    for tile_bit in np.unique(indexed_mask[indexed_mask != 0]):
        query_rows = np.flatnonzero(query_mask & tile_bit)
        indexed_rows = np.flatnonzero(indexed_mask & tile_bit)
        is_match = (
            normalize_rows(vectors[query_rows])
            @ normalize_rows(vectors[indexed_rows]).T
            >= threshold
        )
        # Resident pairs appear in both orders; keep one to avoid double counting.
        is_match &= (resident_mask[query_rows, None] != tile_bit) | (
            nodes[query_rows, None] < nodes[indexed_rows]
        )
        match_counts = np.append(
            is_match @ copies[indexed_rows], copies[query_rows] @ is_match
        )
        labels = _label_tile_components(
            nodes[query_rows], nodes[indexed_rows], is_match
        )
        edges.append(
            np.stack(
                [
                    np.append(nodes[query_rows], nodes[indexed_rows]),
                    labels,
                    match_counts,
                ]
            )[:, match_counts > 0]
        )
    return pa.table(list(np.concatenate(edges, axis=1)), ["node", "other", "links"])


def _label_tile_components(
    query_labels: np.ndarray, indexed_labels: np.ndarray, is_match: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node reachable within the tile: query nodes first, then indexed nodes."""
    sentinel = np.iinfo(np.int64).max
    while (is_match & (query_labels[:, None] != indexed_labels)).any():
        query_labels = np.minimum(
            query_labels, np.where(is_match, indexed_labels, sentinel).min(axis=1)
        )
        indexed_labels = np.minimum(
            indexed_labels,
            np.where(is_match, query_labels[:, None], sentinel).min(axis=0),
        )
    return np.append(query_labels, indexed_labels)
