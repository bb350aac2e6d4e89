"""Report queries that run each corpus operator on a full table in a data directory."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maintlens.llm import (
    bpe,
    embeddings,
    language,
    lines,
    minhash,
    packing,
    quality,
    repeats,
    sharding,
    warc,
)
from maintlens.llm.byte_vocabulary import Vocabulary
from maintlens.llm.rows import encode_utf8
from maintlens.llm.scratch import keep, get_size_bytes
from maintlens.operators.joins import skew_join
from maintlens.sources.tables import DEFAULT_AS_OF, table_path
from maintlens.workspace import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Typical size of a Parquet row group, the unit that a task can read independently.
_ROW_GROUP_BYTES = 128 << 20

# DuckDB reference query that computes the expected output of ``archived_pages`` from the source table.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest), page_id) AS original
    FROM payloads
)
SELECT * EXCLUDE (original), if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM linked
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small and has too few files to use every core."""
    path = table_path(data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    needs_repartition = (
        2 * len(df.inputFiles()) <= num_cores
        and get_size_bytes(spark, path) <= num_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores) if needs_repartition else df


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Give tokenizer_dir, or set TOKENIZER_DIR.")
    return os.path.join(directory, filename)


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = minhash.mark_near_duplicates(docs, minhash.MinHashConfig(threshold))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, its probability of being good, and whether it passes the filter."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(quality.with_text_metrics(docs).drop("text"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte spans, and a hash of the remaining text."""
    marked = repeats.mark_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans = F.col("spans")
    zero = F.lit(0).cast("bigint")
    return marked.select(
        "doc_id",
        F.length(encode_utf8("text")).cast("bigint").alias("n_bytes"),
        F.aggregate(
            spans, zero, lambda acc, span: acc + span["end"] - span["start"]
        ).alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2(repeats.remove_spans_as_bytes(F.col("text"), spans), 256).alias(
            "kept_sha256"
        ),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Write shards with equal row counts, clustered by language, source and length; return each document's location."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = output_dir or new_scratch_path(spark, "shards")
    return sharding.write_shards(
        docs, path, ["lang", "source", "n_chars"], shards
    ).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("bigint") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's sequence and offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with hashes of the token ids and the decoded text."""
    codec = bpe.Codec(
        spark, Vocabulary.from_file(tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    )
    return codec.encode(
        read_corpus_table(spark, data_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from model training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    path = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path, captured_at)
    records = warc.read_archives(spark, path).filter(
        "record_type IN ('response', 'revisit')"
    )
    records = records.select(
        "page_id",
        "record_type",
        F.coalesce("refers_to_record", "record_id").alias("response"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records = keep(records, "archived-records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = skew_join(revisits, originals, ["response"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line; return each document's text and removed line count."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_duplicate_lines(docs).select("doc_id", "n_removed", "text")


def near_duplicate_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's match count and cluster within its label, and whether deduplication keeps it."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    marked = embeddings.mark_near_duplicate_vectors(
        vectors, embeddings.VectorSearchConfig(threshold)
    )
    return marked.select("vec_id", "n_links", "component_id", "kept")
