"""Pack tokenized documents into fixed-length training sequences, splitting only documents that are too long.

Only the chunk count per length is collected to the driver. The resulting plan lists the slots for each length, and
the n-th chunk of a length is assigned to the n-th slot, so the packing is as efficient as on a single machine.
"""

import os
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from maintlens.functions.basics import int_divide
from maintlens.llm.bin_plan import PackingPattern, plan_sequences
from maintlens.llm.rows import join_results, unique_column_name, sanitize_utf8
from maintlens.llm.scratch import keep
from maintlens.llm.workers import WordCache, apply_batch_udf
from maintlens.operators.ordered import with_row_number

ID_BYTES = 4

_TEXT_BATCH_SIZE = 256
_WHITESPACE_PROBE = "It's  one\ttwo,\n\nthree 45 (six) ."
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "seats",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class _Encoder:
    """Encodes texts to token ids, serialized as little-endian unsigned 32-bit integers.

    If the tokenizer discards whitespace, each word is encoded once and cached, and the word ids are concatenated.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache | None:
        text_ids, *word_ids = self._encode(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        return WordCache(self._encode) if text_ids == b"".join(word_ids) else None

    def __call__(self, texts: pa.Array) -> Iterable[bytes]:
        if self._words:
            return self._words.joined(pc.ascii_split_whitespace(texts)).to_pylist()
        return self._encode(texts.to_pylist())

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize documents and return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    The full text is tokenized and ``eos_token_id`` is appended, so a null or empty text yields just that token.
    Only documents longer than ``capacity`` are split, and all chunks but the last are full. ``ids`` holds
    little-endian unsigned 32-bit integers. ``doc_id`` is passed through, so null and duplicate ids get no special
    handling. No other column is read. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = capacity * ID_BYTES

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded = (ids + eos_bytes for ids in encoder.value(texts))
        chunks = [
            [
                ids[start : start + chunk_bytes]
                for start in range(0, len(ids), chunk_bytes)
            ]
            for ids in encoded
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    chunks = F.posexplode(
        apply_batch_udf(tokenize_batch, "array<binary>", sanitize_utf8("text"))
    ).alias("piece", "ids")
    return docs.select("doc_id", chunks).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        int_divide(F.length("ids"), ID_BYTES).alias("length"),
        "ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to chunks with ``doc_id``, ``piece`` and ``length``.

    Chunks of equal length are assigned slots in hash order of ``doc_id`` and ``piece``, which mixes the corpus.
    Duplicate rows each get their own slot. Other columns pass through unless their names collide with the two added
    columns. They are materialized and shuffled once, so drop unneeded ones first. The size of the broadcast slot
    table depends only on ``capacity``.
    """
    spark = chunks.sparkSession
    key_col = unique_column_name(chunks, "piece_key")
    chunks = keep(chunks.withColumn(key_col, F.monotonically_increasing_id()), "pieces")
    length_counts = dict(chunks.groupBy("length").count().collect())
    slots = list(_iter_slot_rows(plan_sequences(length_counts, capacity)))
    slots = pa.table(
        {
            name: pa.array([row[i] for row in slots], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )

    chunk_keys = chunks.select(
        F.col(key_col).alias("key"),
        "length",
        F.xxhash64("doc_id", "piece").alias("lot"),
    )
    ranked = with_row_number(chunk_keys, ["length"], ["lot", "key"], "rank")
    assignments = (
        ranked.join(F.broadcast(spark.createDataFrame(slots)), "length")
        .withColumn("seat", F.col("rank") - F.col("first_rank"))
        .filter("seat >= 0 AND seat < seats")
        .selectExpr(
            "key",
            "first_sequence + seat div per_sequence AS sequence_id",
            "first_offset + seat % per_sequence * length AS offset",
        )
    )
    return join_results(
        chunks,
        key_col,
        assignments,
        lambda slot: {name: slot[name] for name in ("sequence_id", "offset")},
    ).drop(key_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slot_rows(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row of ``_SLOT_COLUMNS`` for each chunk length in each pattern."""
    slot_counts, first_sequence = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in lengths.items():
            yield length, slot_counts[
                length
            ] + 1, per_sequence * num_sequences, per_sequence, first_sequence, offset
            slot_counts[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
