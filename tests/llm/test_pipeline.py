from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import frame
from tests.llm.corpus import (
    clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)
from tests.support import values

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def make_corpus_df(spark, rows):
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, None, "made-up", text and len(text) or 0)
            for doc_id, text in rows
        ],
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    notice = "All rights are reserved here."
    passage = random_text(50, 70)
    long_text = random_text(8, 20_000)
    texts = {
        1: f"{random_text(1)}\n{notice}",
        2: f"{notice[:-1]}!\n{random_text(2)}",
        3: random_text(3, 300),
        4: f"{random_text(3, 300)} and a few words more",
        5: random_text(3, 300),
        6: f"{random_text(6)}({passage})",
        7: f"{random_text(7)}[{passage}]",
        8: "too short",
        9: None,
        None: long_text,
    }
    docs = with_clashing_columns(
        make_corpus_df(spark, [*texts.items(), (1, texts[1])]),
        "kept",
        "spans",
        "removed",
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        stage_input = docs
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(values(docs, "doc_id"))

    assert ids_by_stage[:3] == [
        [1, 1, 2, 3, 4, 5, 6, 7, None],
        [1, 1, 2, 3, 4, 6, 7, None],
        [1, 2, 3, 6, 7, None],
    ]
    cleaned = stage_input.collect()
    expected = {
        1: texts[1],
        2: random_text(2),
        3: texts[3],
        6: f"{random_text(6)}()",
        7: f"{random_text(7)}[]",
        None: long_text,
    }
    assert {row.doc_id: row.text for row in cleaned} == expected
    assert all(
        row.n_chars == len(row.text) for row in cleaned
    ) and clashing_columns_preserved(cleaned)
    assert set(ids_by_stage[-1]) == set(expected)


def test_line_and_passage_dedup_keep_blank_inputs_and_drop_emptied_documents(spark):
    docs = make_corpus_df(
        spark,
        [(1, None), (2, ""), (3, " \n"), (4, random_text(1)), (5, random_text(1))],
    )
    assert values(corpus_pipeline.remove_repeated_lines(spark, docs, ""), "doc_id") == [
        1,
        2,
        3,
        4,
    ]
    deduplicated = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert values(deduplicated, "doc_id", "text") == [(1, None), (2, ""), (3, " \n")]


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_sample_is_quality_filtered_deduplicated_and_densely_packed(spark, sample_dir):
    chunks = corpus_pipeline.run(spark, sample_dir).drop("ids").collect()
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    retained_docs = docs.join(labels, "doc_id", "left").filter(
        F.col("doc_id").isin({chunk.doc_id for chunk in chunks})
    )
    assert retained_docs.filter("quality = 0").count() == 0
    assert (
        retained_docs.filter("quality = 1").count()
        > 0.75 * labels.filter("quality = 1").count()
    )
    assert retained_docs.select("text").distinct().count() == retained_docs.count()

    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
