import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from maintlens.llm.buckets import crossing_pairs
from maintlens.llm.edit_distance import within_edits
from maintlens.llm.lines import LineMatchConfig, line_classes, remove_duplicate_lines
from tests.llm.corpus import (
    clashing_columns_preserved,
    documents,
    brute_force_components,
    random_text,
    with_clashing_columns,
)
from tests.support import values


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14))
def test_banded_edit_distance_matches_full_matrix(left, right):
    distance = edit_distance(left, right)
    assert [within_edits(left, right, limit) for limit in range(8)] == [
        distance <= limit for limit in range(8)
    ]


@pytest.mark.parametrize(("max_edits", "length"), [(2, 36), (3, 22)])
def test_line_classes_match_brute_force_when_many_lines_share_segments(
    spark, max_edits, length
):
    rng, lines = random.Random(max_edits), []
    for i in range(150):
        line = random_text(i % 3)[:length].replace(" ", "_")
        for _ in range(rng.randrange(1, 6)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", "a", "😀"])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    expected = brute_force_components(
        lines, lambda left, right: edit_distance(left, right) <= max_edits
    )
    docs = documents(
        spark,
        [(start, "\n".join(lines[start : start + 5])) for start in range(0, 150, 5)],
    )
    actual = values(
        line_classes(docs, LineMatchConfig(max_edits, min_chars=10)),
        "doc_id",
        "line_no",
        "class_id",
    )
    class_ids = [class_id for _, _, class_id in actual]
    assert [class_ids.index(class_id) for class_id in class_ids] == expected


def test_lines_sharing_only_a_prefix_are_not_compared_pairwise(spark, monkeypatch):
    candidate_counts = []

    def crossing_pairs_spy(members, pair_filter):
        candidate_counts.append(members.count())
        return crossing_pairs(members, pair_filter)

    monkeypatch.setattr("maintlens.llm.lines.crossing_pairs", crossing_pairs_spy)
    docs = documents(
        spark,
        [
            (seed, f"{random_text(0)[:150]}{random_text(seed)[:150]}.")
            for seed in range(1, 500)
        ],
    )
    assert len(set(values(line_classes(docs), "class_id"))) == 499
    assert candidate_counts == [0]


def test_keeps_first_line_per_class_and_handles_edge_case_rows(spark):
    notice = "All rights are reserved here."
    long_text = random_text(1, 30_000)
    cases = [
        (
            2,
            f"short\n{notice}\n\n {notice}\r\nshort\nshore\n",
            f"short\n{notice}\n\nshore\n",
            2,
        ),
        (
            3,
            "All right are reserved here!\nAll rights are revoked here.",
            "All rights are revoked here.",
            1,
        ),
        (None, notice, "", 1),
        (4, None, None, 0),
        (5, "", "", 0),
        *[(6, f"<{long_text}>", f"<{long_text}>", 0)] * 2,
        (7, f"{long_text}\nend", "end", 1),
    ]
    docs = with_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "n_removed"
    )
    rows = remove_duplicate_lines(docs).collect()
    actual = Counter((row.doc_id, row.text, row.n_removed) for row in rows)
    assert actual == Counter(
        (doc_id, text, n_removed) for doc_id, _, text, n_removed in cases
    )
    assert clashing_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).count() == 0
