import math
from collections import Counter

import pyarrow as pa
import pytest

from maintlens.llm.language import identify_languages, train_language_model
from tests.builders import frame
from tests.llm.corpus import (
    clashing_columns_preserved,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import values

LABELLED_SCHEMA = "lang string, text string"

# Three synthetic languages with overlapping syllable sets.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tre", "sun", "pa"),
    "bb": ("ka", "lo", "zü", "sch", "ein", "ber"),
    "cc": ("ka", "mi", "да", "нет", "ço", "eau"),
}


def generate_text(language, seed, word_count):
    return ", ".join(words(seed, word_count, SYLLABLES[language])).capitalize()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, seed, 100))
        for language in SYLLABLES
        for seed in range(20)
    ]
    return train_language_model(
        frame(spark, LABELLED_SCHEMA, [*rows, (None, "unlabelled"), ("dd", None)]),
        max_entries=600,
    )


def test_size_limited_model_classifies_held_out_texts_and_unseen_words(spark, model):
    assert model.languages == tuple(SYLLABLES)
    assert sum(map(len, model.features["places"].to_pylist())) <= 600
    rows = [
        (language, generate_text(language, seed, 12))
        for language in SYLLABLES
        for seed in range(100, 150)
    ]
    rows += [
        (language, "".join(words(1, 6, syllables)))
        for language, syllables in SYLLABLES.items()
    ]
    assert (
        identify_languages(frame(spark, LABELLED_SCHEMA, rows), model)
        .filter("lang <> lang_pred")
        .count()
        == 0
    )


def test_costs_use_word_log_frequencies_with_backoff_to_longest_known_ngrams(spark):
    model = train_language_model(
        frame(spark, LABELLED_SCHEMA, [("x", "ab ab AB cd"), ("y", "ab cd")]),
        max_ngram=2,
    )
    known, unseen = model.identify(pa.array(["ab!", "cq"])).to_pylist()
    assert known == {"lang_pred": "x", "score": pytest.approx(0.75 / (0.75 + 0.5))}
    # Of the bigrams " c", "cq" and "q ", only " c" was seen in training, with frequency 1/12 in x and 1/6 in y.
    assert unseen == {"lang_pred": "y", "score": pytest.approx(2 / 3)}


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text("bb", 1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, "配送"),
        (None, long_text),
        (None, long_text),
    ]
    actual = identify_languages(
        with_clashing_columns(documents(spark, rows), "score", "verdict"), model
    ).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "aa"),
        (None, "bb"),
        (None, "bb"),
    ]
    assert Counter((row.doc_id, row.lang_pred) for row in actual) == Counter(expected)
    scores = {row.doc_id: row.score for row in actual}
    assert scores[1] == 0 and math.isclose(scores[4], 1 / 3) and 0.5 < scores[None] <= 1
    assert clashing_columns_preserved(actual)


def test_untrained_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    untrained = train_language_model(frame(spark, LABELLED_SCHEMA, []))
    assert values(
        identify_languages(documents(spark, [(1, "word")]), untrained), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), model).count() == 0
