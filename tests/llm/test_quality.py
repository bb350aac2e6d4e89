import re
from collections import Counter

import numpy as np
import pytest

from maintlens.llm.label_model import LabelModel
from maintlens.llm.quality import drop_low_quality, score_quality, with_text_metrics
from tests.llm.corpus import (
    clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import collect_by_key, physical_plan, values


def base_measures(text):
    tokens = re.findall("[^ \t-\r]+", text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force_and_use_no_python_udfs(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c\x0by\x0cz\x1f 😀 #<>",
    ]
    texts += ["x\nx\n x\n\n\nx\r\nX", "A b c a b c", random_text(1, 50_000)]
    metrics_df = with_text_metrics(documents(spark, enumerate(texts)))
    actual = collect_by_key(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == {
        doc_id: base_measures(text or "") for doc_id, text in enumerate(texts)
    }
    assert "Python" not in physical_plan(metrics_df)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.5])
    y_true = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 6)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 6)) < 0.8
    )
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 6, prior_weight=0)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_junk == pytest.approx(accuracies, abs=0.03)


def test_rejects_junk_but_keeps_good_document_with_one_negative_vote(spark):
    good = [random_text(seed, 200) for seed in range(60)] + [
        random_text(99, 200).upper()
    ]
    # Synthetic junk: symbol spam, keyword lists, all-caps text, a repeated word and a too-short document.
    junk = [
        separator.join(words(seed, 200))
        for seed in range(5)
        for separator in ("### ", " | ")
    ]
    junk += ["!! ".join(words(seed, 200)).upper() for seed in range(5)] + [
        "again " * 200,
        random_text(1, 49),
    ]
    scored = score_quality(with_text_metrics(documents(spark, enumerate(good + junk))))
    assert values(scored.filter("kept"), "doc_id") == list(range(len(good)))
    metrics = enumerate(map(base_measures, good + junk))
    failed_ids = [
        doc_id
        for doc_id, (n_words, *_, n_repeated) in metrics
        if n_words < 50 or 2 * n_repeated > n_words
    ]
    assert (
        values(scored.filter("base_failed"), "doc_id") == failed_ids
        and len(failed_ids) < len(junk) / 2
    )


def test_keeps_all_clean_documents_and_handles_edge_case_rows(spark):
    rows = [
        (1, random_text(1)),
        (1, random_text(1)),
        (None, random_text(2)),
        (3, None),
        (4, ""),
        (5, random_text(3, 50)),
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept", "n_words")
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert values(filtered, "doc_id", "kept") == [
        (1, "own"),
        (1, "own"),
        (5, "own"),
        (None, "own"),
    ]
    assert clashing_columns_preserved(filtered.collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0
