import math
from array import array
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from maintlens.llm.bin_plan import best_fit_decreasing, plan_sequences
from maintlens.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.llm.corpus import (
    clashing_columns_preserved,
    documents,
    random_text,
    tokenizer_file,
    with_clashing_columns,
)

CAPACITY = 64
HISTOGRAMS = st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 30))


def packed_lengths(patterns):
    return sorted(
        sum(pattern.lengths.elements())
        for pattern in patterns
        for _ in range(pattern.sequences)
    )


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_plan_assigns_each_chunk_once_without_exceeding_capacity(counts):
    patterns = plan_sequences(counts, CAPACITY)
    assert (
        Counter(
            n
            for pattern in patterns
            for n in [*pattern.lengths.elements()] * pattern.sequences
        )
        == counts
    )
    assert max(packed_lengths(patterns), default=0) <= CAPACITY


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_chunk_best_fit(counts):
    bins = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_bin = max((used for used in bins if used + length <= CAPACITY), default=0)
        if best_bin:
            bins.remove(best_bin)
        bins.append(best_bin + length)
    assert packed_lengths(best_fit_decreasing(counts, CAPACITY)) == sorted(bins)


def test_exact_complements_outperform_best_fit_on_worst_case_input_at_scale():
    scale = 10**12
    counts = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert (
        sum(pattern.sequences for pattern in best_fit_decreasing(counts, 100))
        == 11 * scale
    )
    assert (
        sum(pattern.sequences for pattern in plan_sequences(counts, 100)) == 9 * scale
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_tokens_including_edge_cases(spark, name):
    rows = [(n, random_text(n, 1 + n % 25)) for n in range(120)] + [
        (200, random_text(1, 3000))
    ]
    rows += [
        (201, None),
        (202, ""),
        (None, "It's  ΟΔΟΣ\x1fé ́x 😀\n\n"),
        (5, "again"),
        (5, "again"),
    ]
    chunks = tokenize_and_chunk(documents(spark, rows), tokenizer_file(name), CAPACITY)
    packed = pack_chunks(with_clashing_columns(chunks, "offset", "piece_key"), CAPACITY)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    packed = packed.collect()

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, *ids[start : start + CAPACITY])
            for start in range(0, len(ids), CAPACITY)
        )
    actual = [
        (
            c.doc_id,
            c.start,
            *array("I", sequences[c.sequence_id])[c.offset :][: c.length],
        )
        for c in packed
    ]
    assert Counter(actual) == expected
    assert max(map(len, sequences.values())) == 4 * CAPACITY
    assert len(sequences) <= 1.02 * math.ceil(
        sum(chunk.length for chunk in packed) / CAPACITY
    )
    assert clashing_columns_preserved(packed)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                documents(spark, []), tokenizer_file("word_bpe_49k.json")
            )
        ).count()
        == 0
    )
