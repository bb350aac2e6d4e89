"""Distributed byte-level BPE that splits the encoding of long documents across tasks.

Texts are split into overlapping chunks that are pre-tokenized independently. A chunk's first boundaries may be
wrong, but once it shares a boundary with the previous chunk, the two agree from there on. Chunks are stitched at
that shared boundary (the seam), and the pre-tokens between seams are encoded. Decoding concatenates token bytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName
from maintlens.llm.byte_vocabulary import Vocabulary
from maintlens.llm.rows import content_hash, sanitize_utf8
from maintlens.llm.scratch import Scratch, keep
from maintlens.llm.workers import apply_batch_udf, apply_row_udf

# Boundaries this close to a chunk's end may be truncation artifacts: the match could have continued past it.
_BOUNDARY_MARGIN_CHARS = 8


class Codec:
    """BPE encoder and decoder that broadcasts its vocabulary once. Chunks overlap by ``overlap`` characters."""

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: Vocabulary,
        chunk_chars: int = 32_768,
        overlap: int = 256,
    ):
        if not _BOUNDARY_MARGIN_CHARS < overlap <= chunk_chars:
            raise ValueError(
                f"overlap must exceed {_BOUNDARY_MARGIN_CHARS} and be at most chunk_chars."
            )
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(vocabulary.ranks, vocabulary.pattern)
        )
        self._chunk_chars = chunk_chars
        self._overlap = overlap

    def encode(self, docs_df: DataFrame, round_trip: bool = False) -> DataFrame:
        """Encode each row's full ``text`` without special tokens, returning ``doc_id`` and ``ids``.

        With ``round_trip``, the same UDF also produces a ``decoded`` column, avoiding a second transfer to Python.

        Single-chunk texts are encoded without stitching or a shuffle. Null and empty texts produce no ids, and
        invalid UTF-8 becomes the replacement character. ``doc_id`` is passed through, so null ids, duplicate ids
        and duplicate rows are all preserved. Other columns are ignored, and empty input produces empty output.
        """
        texts_df = docs_df.select("doc_id", sanitize_utf8("text").alias("text"))
        is_single_chunk = F.length("text") <= self._chunk_chars + self._overlap
        with Scratch(docs_df.sparkSession, "bpe") as scratch:
            chunks_df = scratch.stage(
                self._pre_tokenised(texts_df.filter(~is_single_chunk))
            )
            encoded_df = keep(self._encoded_chunks(chunks_df), "encoded-chunks")
        unchunked_df = texts_df.filter(is_single_chunk).select(
            "doc_id", F.array().cast("array<int>"), "text"
        )
        result_df = (
            _collect_document_chunks(encoded_df)
            .union(unchunked_df)
            .select("doc_id", F.inline(F.array(self._finished(round_trip))))
        )
        return result_df if round_trip else result_df.drop("decoded")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to raw bytes, which may contain partial characters. Returns null if any id is unknown."""
        vocabulary = self._vocabulary

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return apply_batch_udf(decode_batch, "binary", ids)

    def _finished(self, round_trip: bool) -> Column:
        """Encode the remaining text in ``rest``, append the result to ``ids`` and optionally decode all the ids."""
        vocabulary = self._vocabulary

        def finalize_batch(
            stitched_ids: pa.Array, remaining_text: pa.Array
        ) -> pa.Array:
            remaining_ids = vocabulary.value.encode(
                list(map(vocabulary.value.pre_tokens, remaining_text.to_pylist()))
            )
            parts = zip(
                stitched_ids.to_numpy(zero_copy_only=False),
                remaining_ids.to_numpy(zero_copy_only=False),
            )
            ids = pa.array(list(map(np.concatenate, parts)), remaining_ids.type)
            decoded = (
                vocabulary.value.decode(ids)
                if round_trip
                else pa.nulls(len(ids), pa.binary())
            )
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return apply_batch_udf(
            finalize_batch, "struct<ids: array<int>, decoded: binary>", "ids", "rest"
        )

    def _pre_tokenised(self, texts_df: DataFrame) -> DataFrame:
        """Distribute text chunks across tasks and find pre-token boundaries in the ``head`` and ``tail`` overlaps."""
        vocabulary = self._vocabulary
        stride = self._chunk_chars
        overlap = self._overlap

        def split_into_chunks(text: str) -> list[str]:
            return [
                text[start : start + stride + overlap]
                for start in range(0, len(text) - overlap, stride)
            ]

        def find_overlap_boundaries(chunk: str) -> tuple[np.ndarray, np.ndarray]:
            offsets = vocabulary.value.boundaries(chunk)
            return (
                offsets[offsets < overlap],
                offsets[
                    (offsets >= stride)
                    & (offsets < len(chunk) - _BOUNDARY_MARGIN_CHARS)
                ]
                - stride,
            )

        keyed_df = texts_df.select(
            F.struct("doc_id", content_hash("text")).alias("document"), "text"
        )
        chunks_df = keyed_df.select(
            "document",
            F.posexplode(
                apply_row_udf(split_into_chunks, "array<string>", "text")
            ).alias("n", "chunk"),
        )
        boundaries = apply_row_udf(
            find_overlap_boundaries,
            "struct<head: array<int>, tail: array<int>>",
            "chunk",
        )
        distinct_df = chunks_df.groupBy("document", "n", "chunk").agg(
            F.count("*").alias("copies")
        )
        return distinct_df.select("*", F.inline(F.array(boundaries)))

    def _seams(self, chunks_df: DataFrame) -> DataFrame:
        """Compute each chunk's non-overlapping ``start`` and ``end`` offsets and whether it is ``stitched`` at both.

        A pre-token longer than the overlap can leave two chunks without a shared boundary. Later chunks are then
        not guaranteed to be aligned, so from that point each chunk's range extends to its ``own_end``.
        """
        chunk_window = Window.partitionBy("document").orderBy("n")
        shared_boundary = F.array_min(
            F.array_intersect("head", F.lag("tail").over(chunk_window))
        )
        offsets_df = chunks_df.select(
            "document",
            "n",
            F.when(F.col("n") == 0, 0).otherwise(shared_boundary).alias("seam"),
        )
        start = F.when(
            F.count("seam").over(chunk_window) == F.col("n") + 1, F.col("seam")
        )
        offsets_df = offsets_df.select("document", "n", start.alias("start"))
        end = F.lead("start").over(chunk_window) + self._chunk_chars
        is_last = F.lead("n").over(chunk_window).isNull()
        offsets_df = offsets_df.withColumns(
            {"end": end, "stitched": F.isnotnull("start") & (is_last | end.isNotNull())}
        )
        return offsets_df.withColumn(
            "own_end", F.when(is_last, self._overlap).otherwise(0) + self._chunk_chars
        )

    def _encoded_chunks(self, chunks_df: DataFrame) -> DataFrame:
        """Encode stitched chunks to ``ids``. Other chunks emit their text as ``rest``, to be encoded together later."""
        vocabulary = self._vocabulary

        def encode_batch(*columns: pa.Array) -> pa.Array:
            pre_token_lists = map(
                vocabulary.value.pre_tokens, *(column.to_pylist() for column in columns)
            )
            return vocabulary.value.encode(list(pre_token_lists))

        is_stitched = F.col("stitched")
        start = F.coalesce("start", F.lit(0))
        ids = apply_batch_udf(
            encode_batch,
            "array<int>",
            F.when(is_stitched, F.col("chunk")).otherwise(""),
            start,
            "end",
        )
        remaining_text = F.when(is_stitched, "").otherwise(
            F.substring("chunk", start + 1, F.col("own_end") - start)
        )
        joined_df = chunks_df.join(self._seams(chunks_df), ["document", "n"])
        return joined_df.select(
            "document", "copies", "n", ids.alias("ids"), remaining_text.alias("rest")
        )


def _collect_document_chunks(encoded_df: DataFrame) -> DataFrame:
    """Concatenate each document's ``ids`` and ``rest`` in chunk order, then restore duplicate rows."""
    parts = F.sort_array(F.collect_list(F.struct("n", "ids", "rest"))).alias("parts")
    docs_df = encoded_df.groupBy("document", "copies").agg(parts)
    return docs_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "document.doc_id",
        F.flatten("parts.ids").alias("ids"),
        F.array_join("parts.rest", "").alias("rest"),
    )
