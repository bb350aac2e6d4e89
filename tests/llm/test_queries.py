"""Validate the LLM queries on the full sample tables against independently computed results."""

import hashlib
import zlib
from array import array

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from maintlens.llm import queries
from maintlens.llm.byte_vocabulary import Vocabulary
from tests.support import (
    assert_same_rows,
    collect_by_key,
    plans_written,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def docs(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_filter_matches_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    results = values(
        queries.document_quality(spark, sample_dir).join(labels, "doc_id"),
        "good",
        "kept",
        "base_failed",
    )
    assert (
        sum(good != kept for good, kept, base_failed in results if not base_failed)
        <= len(results) / 100
    )


def test_document_quality_uses_no_python_udfs_or_rdds(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)),
        "rdd",
        property(lambda _: pytest.fail("An RDD was asked for.")),
    )
    with plans_written(spark) as plans:
        queries.document_quality(spark, sample_dir).write.format("noop").mode(
            "append"
        ).save()
    assert len(plans) == 2
    assert not any(
        marker in plan
        for plan in plans
        for marker in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_language_detection_is_accurate_on_held_out_documents(spark, sample_dir, docs):
    actual = collect_by_key(
        queries.document_languages(spark, sample_dir).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert set(actual) == {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        docs[doc_id]["lang"] == language for doc_id, language in actual.items()
    ) >= 0.98 * len(actual)


def test_round_trip_digests_match_tiktoken_ids_and_source_text(spark, sample_dir, docs):
    vocabulary = Vocabulary.from_file(queries.tokenizer_path(queries.BYTE_VOCABULARY))
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    assert collect_by_key(
        queries.token_round_trip(spark, sample_dir),
        "doc_id",
        "ids_sha256",
        "decoded_sha256",
    ) == {
        doc_id: (
            sha256(",".join(map(str, encoding.encode_ordinary(doc["text"])))),
            sha256(doc["text"]),
        )
        for doc_id, doc in docs.items()
    }


def test_packed_piece_checksums_match_tokenizer_ids(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, doc in docs.items():
        ids = array(
            "I", [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    assert values(
        queries.packed_pieces(spark, sample_dir), "doc_id", "start", "ids_crc32"
    ) == sorted(expected)


def test_shards_contain_every_document(spark, sample_dir, docs):
    texts = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    actual = collect_by_key(
        queries.document_shards(spark, sample_dir), "doc_id", "size", "text_crc32"
    )
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.archived_pages(spark, sample_dir),
        run_sql(sample_dir, queries.ARCHIVED_PAGES_SQL),
    )
