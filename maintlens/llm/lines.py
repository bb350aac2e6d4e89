"""Remove exact and near-duplicate lines across a corpus, using a partition-based edit distance join.

Each line is split into ``max_edits + 1`` segments, so any near-duplicate contains at least one of them unchanged
(Li, Deng, Wang and Feng 2011). Segments are indexed by line length and position. Each line probes the index with
the few substrings that could be a segment of an equally long or slightly shorter line, and candidates are verified
by edit distance. Lines that match directly or transitively form a cluster. Lines are identified by a 64-bit hash.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import int_divide
from maintlens.llm.buckets import (
    crossing_pairs,
    filter_shared_across_components,
    parity_sketch,
    sketch_distance,
)
from maintlens.llm.components import connected_components, with_components
from maintlens.llm.edit_distance import within_edits
from maintlens.llm.rows import join_results, evaluate_once
from maintlens.llm.scratch import Scratch, keep
from maintlens.llm.workers import apply_row_udf
from maintlens.operators.joins import skew_join

_SKETCH_WORDS = 4
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

# A single edit removes at most two character bigrams and adds at most two.
_BIGRAMS_PER_EDIT = 4


@dataclass(frozen=True)
class LineMatchConfig:
    """Match settings: lines match within ``max_edits`` code point edits, ignoring leading and trailing whitespace.

    Lines shorter than ``min_chars`` must match exactly, since short lines are often similar by chance. Blank lines
    never match.
    """

    max_edits: int = 2
    min_chars: int = 20

    def __post_init__(self):
        if not 0 <= 2 * self.max_edits < self.min_chars:
            raise ValueError(
                "min_chars must exceed twice max_edits, which can't be negative."
            )

    @property
    def segments(self) -> int:
        """The number of segments each line is split into."""
        return self.max_edits + 1

    def probes(self, line: Column, length: Column) -> Column:
        """Return the index keys to probe for a line, starting with the keys of its own segments.

        At least one unchanged segment has no more edits than segments on either side of it. This bounds its shift
        relative to both ends of the line.
        """
        alignments = [
            (length_diff, shift, segment)
            for length_diff in range(self.segments)
            for shift in sorted(range(-self.max_edits, self.segments), key=abs)
            for segment in range(self.segments)
            if abs(shift) <= segment
            and abs(length_diff - shift) <= self.max_edits - segment
        ]
        keys = []
        for length_diff, shift, segment in alignments:
            indexed_length = length.cast("bigint") - length_diff
            start, end = (
                int_divide(indexed_length * boundary, self.segments)
                for boundary in (segment, segment + 1)
            )
            keys.append(
                F.xxhash64(
                    indexed_length,
                    F.lit(segment),
                    F.substring(line, start + shift + 1, end - start),
                )
            )
        return F.array(*keys)


def line_classes(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no`` and ``class_id`` (the cluster id) for every non-blank line."""
    with Scratch(docs.sparkSession, "lines") as scratch:
        clustered_df = _cluster_lines(docs, config, scratch)
        return keep(
            clustered_df.select(
                "key.doc_id", "line_no", F.col("component").alias("class_id")
            ),
            "line-classes",
        )


def remove_duplicate_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    count: str = "n_removed",
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping the first of each cluster. ``count`` names the removed-line count column.

    Lines are split on line feeds and may be of any length. They are ordered by ``doc_id`` (nulls last), then by
    line number; rows that share an id are ordered by text hash. Rows with the same id and text are treated as one
    document and get identical results. Null, empty and duplicate-free texts are unchanged, and a text with all its
    lines removed becomes empty. All rows are retained, and other columns are preserved unless ``count`` overwrites
    one. Empty input produces empty output.
    """
    with Scratch(docs.sparkSession, "lines") as scratch:
        sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "line_no")
        lines = _cluster_lines(docs, config, scratch).select(
            "component", sort_key.alias("place")
        )
        clusters = lines.groupBy("component").agg(
            F.min("place").alias("first"), F.count("*").alias("lines")
        )
        duplicates = skew_join(
            lines, clusters.filter("lines > 1"), ["component"]
        ).filter("place <> first")
        removals = keep(
            duplicates.groupBy("place.key").agg(
                F.collect_set("place.line_no").alias("lines")
            ),
            "removed-lines",
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        deduped_text = evaluate_once(
            F.split("text", "\n"),
            lambda lines: _concat_remaining_lines(lines, removal["lines"]),
        )
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(deduped_text),
            count: F.coalesce(F.array_size(removal["lines"]), F.lit(0)).cast("bigint"),
        }

    return join_results(docs, _document_key(), removals, build_output_columns)


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def _concat_remaining_lines(lines: Column, removed_line_nos: Column) -> Column:
    remaining_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
    )
    return F.array_join(
        F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_df = docs.select(_document_key().alias("key"), "text")
    exploded_df = keyed_df.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # explode(array(...)) ensures the trimmed line and its length are computed once, not re-evaluated by the filter.
    trimmed_df = exploded_df.select(
        "key",
        "line_no",
        F.explode(F.array(_strip_whitespace(F.col("line")))).alias("line"),
    )
    with_length_df = trimmed_df.withColumn(
        "length", F.explode(F.array(F.length("line")))
    )
    return with_length_df.filter("length > 0").withColumn("node", F.xxhash64("line"))


def _strip_whitespace(line: Column) -> Column:
    """Strip leading and trailing whitespace. ``btrim`` with a character list is slow, so only call it when needed."""
    whitespace = " \t\r"
    needs_trim = F.greatest(
        *[
            predicate(char)
            for char in whitespace
            for predicate in (line.startswith, line.endswith)
        ]
    )
    return F.when(needs_trim, F.btrim(line, F.lit(whitespace))).otherwise(line)


def _cluster_lines(
    docs: DataFrame, config: LineMatchConfig, scratch: Scratch
) -> DataFrame:
    """Return ``key``, ``line_no`` and ``component`` for every line. Text is only staged for candidate matches."""
    lines = _explode_lines(docs)
    length = F.col("length")
    probes = F.when(
        length >= config.min_chars, config.probes(F.col("line"), length)
    ).alias("probes")
    hits = scratch.stage(
        _find_segment_matches(
            scratch.stage(lines.select("node", probes).distinct()), config
        )
    )

    candidate_nodes = hits.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    candidates = (
        lines.groupBy("node")
        .agg(F.first("line").alias("line"))
        .join(candidate_nodes, "node")
    )
    candidates = scratch.stage(
        candidates.withColumn(
            "sketch", apply_row_udf(_bigram_sketch, "array<bigint>", "line")
        )
    )

    components = connected_components(
        _verify_pairs(hits.select("node", "other").distinct(), candidates, config),
        scratch,
    )
    unresolved_df = _find_unresolved_lines(
        with_components(candidates, components), config
    )
    members = scratch.stage(skew_join(hits.drop("other"), unresolved_df, ["node"]))
    sketch_filter = (
        sketch_distance("a.sketch", "b.sketch", _SKETCH_WORDS)
        <= _BIGRAMS_PER_EDIT * config.max_edits
    )
    new_edges = _verify_pairs(
        crossing_pairs(members, F.expr("a.indexed OR b.indexed") & sketch_filter),
        candidates,
        config,
    )
    components = connected_components(components.union(new_edges), scratch)
    return with_components(
        scratch.stage(lines.select("key", "line_no", "node")), components
    )


def _find_segment_matches(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return probes that match another line's segment, with the bucket's smallest indexed node as ``other``."""
    probes = lines.select("node", F.posexplode("probes").alias("place", "bucket"))
    probes = probes.select(
        "node", "bucket", (F.col("place") < config.segments).alias("indexed")
    )
    index = probes.filter("indexed").groupBy("bucket").agg(F.min("node").alias("other"))
    return skew_join(probes, index, ["bucket"]).filter("node <> other")


def _find_unresolved_lines(
    labelled_df: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return lines that could still match another component, using a pigeonhole filter on much finer segments.

    All but ``max_edits`` of these segments must occur in another component at nearly the same offset. This prunes
    lines that only share a prefix or suffix from a bucket, in linear time and with no false negatives.
    """
    length = F.length("line")
    max_edits = config.max_edits

    def get_segment_width(line_length: Column) -> Column:
        """Return a power-of-two width, so that lines of similar length are usually segmented the same way."""
        return F.pow(
            2,
            F.floor(F.log2(F.greatest(line_length / (3 * config.segments), F.lit(1)))),
        ).cast("int")

    widths = F.array_distinct(
        F.array(
            *[
                get_segment_width(length + delta)
                for delta in range(-max_edits, max_edits + 1)
            ]
        )
    )
    start = F.expr("slot * width + shift")
    segments = (
        labelled_df.select(
            "node",
            "component",
            "line",
            length.alias("length"),
            F.explode(widths).alias("width"),
        )
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    F.lit(0),
                    int_divide(F.col("length") + max_edits, F.col("width")) - 1,
                )
            ),
        )
        .withColumn("shift", F.explode(F.lit(list(range(-max_edits, max_edits + 1)))))
        .filter(start.between(0, F.expr("length - width")))
        .select(
            "node",
            "component",
            F.xxhash64("width", "slot", F.substring("line", start + 1, "width")).alias(
                "piece"
            ),
            (
                (F.col("shift") == 0)
                & (F.col("width") == get_segment_width(F.col("length")))
            ).alias("own"),
        )
    )
    shared_counts = (
        filter_shared_across_components(segments, "piece")
        .filter("own")
        .groupBy("node")
        .count()
    )
    has_min_overlap = (
        F.col("count") >= int_divide(length, get_segment_width(length)) - max_edits
    )
    return (
        labelled_df.join(shared_counts, "node")
        .filter(has_min_overlap)
        .select("node", "component", "sketch")
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: LineMatchConfig
) -> DataFrame:
    texts = candidates.select("node", "line")
    text_pairs = skew_join(
        skew_join(pairs, texts, ["node"]), texts.toDF("other", "other_line"), ["other"]
    )
    is_match = apply_row_udf(
        partial(within_edits, max_edits=config.max_edits),
        "boolean",
        "line",
        "other_line",
    )
    return text_pairs.filter(is_match).select("node", "other")


def _bigram_sketch(line: str) -> np.ndarray:
    code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return parity_sketch(
        code_points[:-1] * _HASH_MULTIPLIERS[0]
        + code_points[1:] * _HASH_MULTIPLIERS[1],
        _SKETCH_WORDS,
    )
