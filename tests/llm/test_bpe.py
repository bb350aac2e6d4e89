import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from maintlens.llm.bpe import Codec
from maintlens.llm.byte_vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm.corpus import (
    documents,
    random_text,
    tokenizer_file,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "l",
    "re",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "aaaa",
    "é",
    "配",
    "😀",
    "1",
    "!",
    "\x1c",
    " ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def make_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_both_merge_strategies_match_tiktoken(vocabulary):
    reference = make_tiktoken_encoding(vocabulary)

    @settings(deadline=None, database=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
            | st.text("aerté", max_size=80),
            max_size=4,
        )
    )
    def check(texts):
        encoded = vocabulary.encode([vocabulary.pre_tokens(text) for text in texts])
        assert encoded.to_pylist() == [
            reference.encode_ordinary(text) for text in texts
        ]
        assert vocabulary.decode(encoded).to_pylist() == [
            text.encode() for text in texts
        ]

    check()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(vocabulary):
    token_ids = pa.array(
        [[vocabulary.ranks[b"\xe9"]], None, [], [-1], [0, 10**6]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(token_ids).to_pylist() == [b"\xe9", None, b"", None, None]


# With the second pattern, two scans of a long digit run can stay misaligned until the run ends.
@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, SPLIT_PATTERN.replace(r" ?\p{N}+", r"\p{N}{1,3}")]
)
def test_chunked_encoding_matches_full_text_encoding_including_edge_cases(
    spark, vocabulary, pattern
):
    rng = random.Random(2)
    vocabulary = Vocabulary(vocabulary.ranks, pattern)
    rows = [(n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=2 * n))) for n in range(200)]
    rows += [
        (300 + n, f"{random_text(n, 20)}{fragment * 500}{random_text(n, 20)}")
        for n, fragment in enumerate(["x", " ", "!'", "1234"])
    ]
    rows += [
        (None, random_text(1)),
        (None, random_text(2)),
        (7, random_text(3)),
        (7, random_text(3)),
        (400, None),
        (401, random_text(4, 5000)),
    ]
    rows += [(500 + size, random_text(5)[:size]) for size in range(54, 100)] + [
        (600, "<|endoftext|>")
    ]
    codec = Codec(spark, vocabulary, chunk_chars=40, overlap=20)
    encoded = codec.encode(with_clashing_columns(documents(spark, rows), "ids"))
    actual = Counter(
        (row.doc_id, row.raw, *row.ids)
        for row in encoded.withColumn("raw", codec.decode("ids")).collect()
    )
    reference = make_tiktoken_encoding(vocabulary)
    assert actual == Counter(
        (doc_id, (text or "").encode(), *reference.encode_ordinary(text or ""))
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert Codec(spark, vocabulary).encode(documents(spark, [])).count() == 0
