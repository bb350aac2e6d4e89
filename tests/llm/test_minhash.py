import random

import numpy as np
import pytest

from maintlens.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.corpus import (
    clashing_columns_preserved,
    documents,
    brute_force_components,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import collect_by_key

SIMILARITY = MinHashConfig(0.85)


def shingles(text):
    tokens = text.encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def apply_random_edits(original, seed, n_edits):
    rng, edited = random.Random(seed), list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"new{rng.random()}"
    return edited


def test_components_match_brute_force_on_clusters_chains_and_shared_passage(spark):
    word_lists = [
        apply_random_edits(words(1, 300), seed, seed % 7) for seed in range(80)
    ]
    revision = words(2, 200)
    for step in range(25):
        revision = apply_random_edits(revision, 100 + step, 3)
        word_lists.append(revision)
    word_lists += [words(3, 150) + words(200 + seed, 5 + seed) for seed in range(60)]
    # These pairs share 85 and 84 of 100 shingles: exactly at the Jaccard threshold, and just below it.
    word_lists += [words(4, 104), words(4, 89), words(5, 104), words(5, 88)]
    texts = [
        *map(" ".join, word_lists),
        "Two\tWORDS ",
        "two words",
        "Éa",
        "éa",
        "a b",
        "a b",
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text) for text in texts]
    components = brute_force_components(
        shingle_sets, lambda a, b: 100 * len(a & b) >= 85 * len(a | b)
    )

    marked = mark_near_duplicates(documents(spark, enumerate(texts)), SIMILARITY)
    expected = {
        doc_id: (len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(components)
    }
    assert (
        collect_by_key(marked, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_half_key_collision_rate_matches_lsh_sizing_assumption():
    signatures = [
        [
            SIMILARITY.signature(random_text(seed, count).encode())[1]
            for count in (204, 174)
        ]
        for seed in range(500)
    ]
    collisions = np.array([left == right for left, right in signatures]).reshape(
        -1, 2, SIMILARITY.halves
    )
    assert collisions.mean() == pytest.approx(0.85**4, abs=0.02)
    assert collisions.any(axis=2).all()


LONG_TEXT = random_text(7, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "same"),
    (4, "same"),
    (None, "same"),
    (None, "own"),
    (4, "other"),
]


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT), (9, f"{LONG_TEXT} more")]),
        "kept",
    )
    rows = mark_near_duplicates(docs).collect()
    assert sorted(
        ((row.doc_id, row.component_id, row.kept) for row in rows), key=repr
    ) == [
        *[(doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 4, 4, 8)],
        (9, 8, False),
        (None, 4, False),
        (None, None, True),
    ]
    assert clashing_columns_preserved(rows)


def test_deduplication_keeps_one_row_per_component_and_all_blank_documents(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (4, "SAME"), (5, "")]), "kept"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=repr) == [
        1,
        2,
        3,
        4,
        4,
        5,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).count() == 0
