"""Exact substring deduplication across a corpus using suffix arrays.

A single suffix array would be many times the size of the corpus, so suffixes are first partitioned by content.
Each sliding window of the minimum passage length has an *anchor* (minimizer): the minimum hash of its byte n-grams.
Identical windows have the same anchor, and consecutive windows that share an anchor form a *fragment*. Fragments
whose anchor occurs only once are never shuffled. The rest are partitioned by anchor, and each task builds a suffix
array and finds duplicate windows from the longest common prefix (LCP) of adjacent suffixes. Anchors are only used
for partitioning, so the result is exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.llm.rows import join_results, content_hash, encode_utf8
from maintlens.llm.scratch import Scratch, keep
from maintlens.llm.suffix_array import SuffixArray
from maintlens.llm.workers import apply_batch_udf, apply_row_udf
from maintlens.operators.joins import skew_join

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1 << 15
_WINDOWS_PER_FRAGMENT = 512
_FRAGMENT_BATCH_SIZE = 1 << 14
_BLOCK_BYTES = 1 << 17


@dataclass(frozen=True)
class PassageConfig:
    """``min_bytes`` is the minimum passage length; ``crowd`` caps the distinct fragments searched per anchor."""

    min_bytes: int = 200
    crowd: int = 2048

    def __post_init__(self):
        if self.min_bytes < 1 or self.crowd < 1:
            raise ValueError("min_bytes and crowd must be positive.")


def mark_duplicate_spans(
    docs: DataFrame, config: PassageConfig = PassageConfig(), spans: str = "spans"
) -> DataFrame:
    """Add a ``spans`` column with the ranges of each text covered by passages that occur more than once.

    Spans are sorted, maximal, half-open ``[start, end)`` ranges of UTF-8 bytes. Occurrences may overlap or be in
    the same text, but never cross a text boundary. Every occurrence is marked, so no tie-breaking is needed.
    Null, empty and short texts have no spans, and long texts are not truncated. IDs are ignored, so a duplicate
    row counts as another occurrence. An existing ``spans`` column is overwritten and other columns are preserved.
    Empty input produces empty output.
    """
    texts = docs.select(encode_utf8("text").alias("data")).filter(
        F.length("data") >= config.min_bytes
    )
    with Scratch(docs.sparkSession, "repeats") as scratch:
        distinct = scratch.stage(
            _deduplicate_with_counts(texts.withColumn("key", content_hash("data")))
        )
        matches = _find_duplicate_ranges(
            distinct, config, max(1, config.min_bytes // 4), scratch
        )
        duplicates = distinct.filter("copies > 1").select(
            "key", F.lit(0).alias("start"), F.col("size").alias("end")
        )
        ranges = matches.unionByName(duplicates).groupBy("key")
        ranges = ranges.agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
        merged = keep(_merged(ranges), "repeated-spans")
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    return join_results(
        docs,
        content_hash(encode_utf8("text")),
        merged,
        lambda result: {spans: F.coalesce(result["spans"], empty_spans)},
    )


def remove_spans_as_bytes(text: Column, spans: Column) -> Column:
    """Return the text as bytes with the spans removed. Span boundaries may split a multi-byte character."""
    cleaned = apply_row_udf(
        _remove_spans_as_bytes,
        "binary",
        F.when(F.size(spans) > 0, encode_utf8(text)),
        spans["start"],
        spans["end"],
    )
    return F.coalesce(cleaned, encode_utf8(text))


def remove_spans_as_text(text: Column, spans: Column) -> Column:
    """Remove every character that overlaps a span. Text without spans, including null, is returned unchanged."""
    cleaned = apply_row_udf(
        _remove_spans_as_text,
        "string",
        F.when(F.size(spans) > 0, encode_utf8(text)),
        spans["start"],
        spans["end"],
    )
    return F.coalesce(cleaned, text)


def _iter_uncovered_segments(
    data: bytes, starts: list[int], ends: list[int]
) -> Iterator[bytes]:
    return (
        data[prev_end:next_start]
        for prev_end, next_start in zip([0, *ends], [*starts, len(data)])
    )


def _remove_spans_as_bytes(
    data: bytes | None, starts: list[int], ends: list[int]
) -> bytes | None:
    return (
        None if data is None else b"".join(_iter_uncovered_segments(data, starts, ends))
    )


def _remove_spans_as_text(
    data: bytes | None, starts: list[int], ends: list[int]
) -> str | None:
    return (
        None
        if data is None
        else "".join(
            segment.decode(errors="ignore")
            for segment in _iter_uncovered_segments(data, starts, ends)
        )
    )


def _deduplicate_with_counts(texts: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate by ``key`` and ``group_cols``, adding the byte length (``size``) and row count (``copies``)."""
    distinct = texts.groupBy("key", *group_cols).agg(
        F.first("data").alias("data"), F.count("*").alias("copies")
    )
    return distinct.withColumn("size", F.length("data"))


def _find_duplicate_ranges(
    texts: DataFrame, config: PassageConfig, anchor_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of the ranges duplicated within or across distinct texts.

    A frequently quoted line creates a hot anchor, with a different fragment from each document. To handle the skew,
    those fragments are processed recursively as texts, with the hash of the whole window as the anchor so that
    different windows are spread across different anchors.
    """
    compute_metadata = partial(
        _compute_fragment_metadata, window=config.min_bytes, anchor_bytes=anchor_bytes
    )
    metadata_schema = "struct<anchor: array<bigint>, start: array<int>, size: array<int>, uses: array<int>>"
    metadata_df = scratch.stage(
        texts.select(
            "key",
            apply_batch_udf(compute_metadata, metadata_schema, "data").alias("outline"),
        )
    )
    candidates = scratch.stage(_find_candidate_fragments(metadata_df))

    # Fix the partition count: AQE can't predict that fragments are several times larger than their source texts.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidate_texts = (
        texts.select("key", "data")
        .repartition(num_partitions, "key")
        .join(candidates, "key")
    )
    fragments = candidate_texts.mapInArrow(
        _extract_fragments, "text_key binary, anchor bigint, offset int, data binary"
    )
    fragments = scratch.stage(fragments.withColumn("key", content_hash("data")))

    distinct = _deduplicate_with_counts(fragments, "anchor")
    if anchor_bytes < config.min_bytes:
        hot_anchors = fragments.groupBy("anchor").agg(
            F.count_distinct("key").alias("crowd")
        )
        hot_anchors = hot_anchors.filter(F.col("crowd") > config.crowd)
        distinct = scratch.stage(
            skew_join(distinct, scratch.stage(hot_anchors), ["anchor"], "left")
        )
        matches = _search_fragments(distinct.filter("crowd IS NULL"), config)
        skewed = distinct.filter("crowd IS NOT NULL")
        if not skewed.isEmpty():
            duplicates = skewed.filter("copies > 1").select("key", F.lit(0), "size")
            matches = matches.union(duplicates).union(
                _find_duplicate_ranges(skewed, config, config.min_bytes, scratch)
            )
    else:
        matches = _search_fragments(distinct, config)

    joined = skew_join(
        fragments.select("key", "text_key", "offset"), scratch.stage(matches), ["key"]
    )
    return joined.selectExpr(
        "text_key AS key", "offset + start AS start", "offset + end AS end"
    )


def _find_candidate_fragments(metadata_df: DataFrame) -> DataFrame:
    """For each text, collect the fragments whose anchor occurs more than once in the corpus."""
    flattened = metadata_df.select("key", "outline.*")
    fragments = flattened.select(
        "key", F.inline(F.arrays_zip("anchor", "start", "size"))
    )
    anchor_counts = flattened.select(F.inline(F.arrays_zip("anchor", "uses")))
    repeated_anchors = (
        anchor_counts.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
        .drop("uses")
    )
    candidates = skew_join(fragments, repeated_anchors, ["anchor"], "left_semi")
    return candidates.groupBy("key").agg(
        F.collect_list(F.struct("anchor", "start", "size")).alias("cuts")
    )


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract fragments in bounded batches. Spark's built-in function would copy the text for each fragment."""
    for batch in batches:
        texts, all_candidates = batch["data"].to_pylist(), batch["cuts"].flatten()
        all_row_indices = np.repeat(
            np.arange(len(batch)), batch["cuts"].value_lengths()
        )
        for offset in range(0, len(all_candidates), _FRAGMENT_BATCH_SIZE):
            row_indices, candidates = (
                values[offset : offset + _FRAGMENT_BATCH_SIZE]
                for values in (all_row_indices, all_candidates)
            )
            anchors, starts, sizes = candidates.flatten()
            slices = zip(
                row_indices.tolist(),
                starts.to_numpy().tolist(),
                sizes.to_numpy().tolist(),
            )
            data = [
                texts[row_index][start : start + size]
                for row_index, start, size in slices
            ]
            keys = batch["key"].take(row_indices)
            yield pa.record_batch(
                {"text_key": keys, "anchor": anchors, "offset": starts, "data": data}
            )


def _compute_fragment_metadata(
    texts: pa.Array, window: int, anchor_bytes: int
) -> pa.Array:
    """For each text, compute every fragment's ``anchor``, ``start``, ``size`` and local anchor count (``uses``).

    Anchor occurrences are counted instead of fragments because periodic text can repeat within a single fragment.
    """
    data = b"".join(texts.to_pylist())
    lengths = pc.binary_length(texts).to_numpy()
    text_ends = np.cumsum(lengths)
    # Texts are scanned as one buffer, so split runs where windows start and stop crossing a text boundary.
    split_points = np.sort(np.concatenate([text_ends - window + 1, text_ends]))
    runs = []
    for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
        anchors, starts, anchor_counts = _find_anchor_runs(
            chunk, split_points - offset, window, anchor_bytes
        )
        runs.append([anchors.view(np.int64), starts + offset, anchor_counts])
    anchors, starts, anchor_counts = np.concatenate(runs, axis=1)
    sizes = np.diff(starts, append=len(data) - window + 1) + window - 1

    text_indices = text_ends.searchsorted(starts, "right")
    in_bounds = starts + sizes <= text_ends[text_indices]
    list_offsets = (
        text_indices[in_bounds].searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
    )
    int_fields = {
        "start": starts - (text_ends - lengths)[text_indices],
        "size": sizes,
        "uses": anchor_counts,
    }
    fields = {
        "anchor": anchors,
        **{name: values.astype(np.int32) for name, values in int_fields.items()},
    }
    list_arrays = [
        pa.ListArray.from_arrays(list_offsets, values[in_bounds])
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(fields))


def _find_anchor_runs(
    data: bytes, split_points: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start offset and anchor occurrence count for each run of windows sharing an anchor."""
    word_size = 8 if anchor_bytes > 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
    ).astype(np.uint64)
    hashes = _sliding_reduce(_combine_hashes, words, anchor_bytes, covered=word_size)
    anchors = _sliding_reduce(np.minimum, hashes, window - anchor_bytes + 1)

    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    is_run_start[
        split_points[(split_points >= 0) & (split_points < len(is_run_start))]
    ] = True
    boundaries = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    for run in np.flatnonzero(np.diff(boundaries) > _WINDOWS_PER_FRAGMENT):
        is_run_start[boundaries[run] : boundaries[run + 1] : _WINDOWS_PER_FRAGMENT] = (
            True
        )

    anchors = anchors[is_run_start]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    return (
        anchors,
        np.flatnonzero(is_run_start),
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors),
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    return mixed


def _sliding_reduce(
    combine: Callable, values: np.ndarray, width: int, covered: int = 1
) -> np.ndarray:
    """Reduce over sliding windows of ``width`` by doubling. Each input value already spans ``covered`` positions."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _search_fragments(fragments: DataFrame, config: PassageConfig) -> DataFrame:
    partitioned = fragments.select(
        "anchor", "key", "data", "size", "copies"
    ).repartition("anchor")
    search = partial(_search_partition, window=config.min_bytes)
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search, "key binary, start int, end int"
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition sorted by anchor in size-bounded blocks, never splitting an anchor across blocks."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = pending["anchor"].to_numpy()
        sizes = pending["size"].to_numpy()
        group_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        _, first_groups = np.unique(
            (np.cumsum(sizes) - sizes)[group_starts] // _BLOCK_BYTES, return_index=True
        )
        block_starts = group_starts[first_groups]
        for start, end in zip(block_starts, block_starts[1:]):
            yield _search_block(pending[start:end], window)
        pending = pending[block_starts[-1] :]
    if pending is not None:
        yield _search_block(pending, window)


def _search_block(fragments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges of duplicate windows in each fragment, weighting suffixes by their fragment's ``copies``."""
    sizes = fragments["size"].to_numpy()
    ends = np.cumsum(sizes)
    fragment_ids = np.repeat(np.arange(len(sizes)), sizes)
    suffix_array = SuffixArray(b"".join(fragments["data"].to_pylist()), window)
    suffixes = suffix_array.order[
        suffix_array.order + window <= ends[fragment_ids[suffix_array.order]]
    ]

    passage_ids = np.append(
        0, np.cumsum(suffix_array.common_prefixes(suffixes) < window)
    )
    occurrences = np.bincount(
        passage_ids, weights=fragments["copies"].to_numpy()[fragment_ids[suffixes]]
    )
    duplicate_offsets = np.sort(suffixes[occurrences[passage_ids] > 1])

    is_range_start = (np.diff(duplicate_offsets, prepend=-2) > 1) | (
        np.diff(fragment_ids[duplicate_offsets], prepend=-1) > 0
    )
    first = duplicate_offsets[is_range_start]
    last = duplicate_offsets[np.roll(is_range_start, -1)]
    base = (ends - sizes)[fragment_ids[first]]
    ranges = {
        "start": (first - base).astype(np.int32),
        "end": (last + window - base).astype(np.int32),
    }
    return pa.record_batch(
        {"key": fragments["key"].take(fragment_ids[first]), **ranges}
    )


def _merged(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges.

    Starts and ends are sorted independently, so there is a gap wherever an end precedes the next start.
    """
    sorted_bounds = F.struct(
        F.sort_array("starts").alias("starts"), F.sort_array("ends").alias("ends")
    )
    starts, ends = F.col("starts"), F.col("ends")
    span_starts = F.filter(
        starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
    )
    span_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    spans = F.arrays_zip(span_starts, span_ends).cast(_SPANS_SCHEMA)
    return ranges.select("key", F.inline(F.array(sorted_bounds))).select(
        "key", spans.alias("spans")
    )
