import os
import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maintlens.llm.repeats import (
    PassageConfig,
    remove_spans_as_bytes,
    mark_duplicate_spans,
    remove_spans_as_text,
)
from maintlens.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_order_and_common_prefixes_match_naive_sort(data, depth):
    array = SuffixArray(data, depth)
    assert sorted(array.order) == list(range(len(data)))
    padded = [data[start : start + depth].ljust(depth, b"\0") for start in array.order]
    assert padded == sorted(padded)
    expected = [
        len(os.path.commonprefix([data[a : a + depth], data[b : b + depth]]))
        for a, b in pairwise(array.order)
    ]
    assert array.common_prefixes(array.order).tolist() == expected


def brute_force_spans(texts, size):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + size]
        for data in encoded
        for start in range(len(data) - size + 1)
    )
    for data in encoded:
        spans = []
        for start in (
            start
            for start in range(len(data) - size + 1)
            if counts[data[start : start + size]] > 1
        ):
            if spans and start <= spans[-1][1]:
                span_start, _ = spans.pop()
                spans.append((span_start, start + size))
            else:
                spans.append((start, start + size))
        yield spans


@pytest.mark.parametrize(
    "passages", [PassageConfig(), PassageConfig(min_bytes=24, crowd=3)]
)
def test_spans_match_brute_force_on_quotations_periodic_text_and_edge_cases(
    spark, passages
):
    rng = random.Random(3)
    quoted = random_text(1, 80)
    long_text = random_text(2, 20_000)
    texts = [
        f"{random_text(10 + n, 40)}{quoted[rng.randrange(200) :][: 30 + 6 * n]}{random_text(99 + n, 40)}"
        for n in range(50)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        quoted,
        quoted,
        long_text,
        long_text[50_000:90_000],
        "a" * 201,
        "b" * 200,
        "é" * 3000,
    ]
    texts += [
        f"{random_text(5, 50)}{'xyz' * 68}{random_text(6, 50)}",
        "\0" * 250,
        random_text(7, 60) * 2,
    ]
    # The first two texts contain a passage of the third when concatenated, but neither does alone.
    texts += [random_text(8, 60)[:150], random_text(8, 60)[150:300], random_text(8, 60)]
    docs = with_clashing_columns(
        documents(spark, [(n % 5 or None, text) for n, text in enumerate(texts)]),
        "spans",
    )
    rows = mark_duplicate_spans(docs, passages).collect()
    expected = zip(texts, brute_force_spans(texts, passages.min_bytes))
    assert Counter((row.text, *map(tuple, row.spans)) for row in rows) == Counter(
        (t, *s) for t, s in expected
    )
    assert clashing_columns_preserved(rows)


def test_span_removal_is_exact_for_bytes_and_character_aligned_for_text(spark):
    spans = F.expr("IF(doc_id = 1, array(named_struct('start', 2, 'end', 5)), array())")
    df = documents(spark, [(1, "aébéc"), (2, None)]).withColumn("spans", spans)
    df = df.select(
        remove_spans_as_bytes(F.col("text"), F.col("spans")),
        remove_spans_as_text(F.col("text"), F.col("spans")),
    )
    assert list(map(tuple, df.collect())) == [(b"a\xc3\xa9c", "ac"), (b"", None)]


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicate_spans(documents(spark, [])).count() == 0
