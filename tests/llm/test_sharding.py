import random
from collections import Counter

import numpy as np
import pytest

from maintlens.llm.sharding import files_in_box, hilbert_index, read_box, write_shards
from tests.builders import frame
from tests.llm.corpus import (
    clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)
from tests.support import values

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"
DIMENSIONS = ["source", "n_chars"]


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.indices([1 << bits] * axes).reshape(axes, -1)
    index = hilbert_index(list(cells), bits)
    assert sorted(index) == list(range(len(index)))
    assert set(np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0)) == {1}


def test_shards_are_balanced_hilbert_ranges_and_either_dimension_prunes_files(
    spark, tmp_path
):
    rng = random.Random(1)
    path = str(tmp_path / "shards")
    rows = [
        (n, f"text {n}", f"site{rng.randrange(100):02}", rng.randrange(1000))
        for n in range(2003)
    ]
    sharded_df = write_shards(
        frame(spark, DOCUMENT_SCHEMA, rows), path, DIMENSIONS, shards=4, runs=32
    )
    assignments = values(sharded_df, "shard", "slot", "curve_index")
    sizes = Counter(shard for shard, _, _ in assignments)
    assert sorted(sizes.values()) == [500, 501, 501, 501]
    assert [slot for _, slot, _ in assignments] == [
        slot for shard in range(4) for slot in range(sizes[shard])
    ]
    assert assignments == sorted(assignments, key=lambda row: row[2])

    for bounds in ({"source": ("site10", "site19")}, {"n_chars": (600, 700)}):
        assert (
            files_in_box(spark, path, bounds).count()
            < files_in_box(spark, path, {}).count() / 2
        )
    result_df = read_box(
        spark, path, {"source": ("site10", "site40"), "n_chars": (600, 700)}
    )
    expected = [
        n
        for n, _, site, size in rows
        if "site10" <= site <= "site40" and 600 <= size <= 700
    ]
    assert values(result_df, "doc_id") == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_runs_are_balanced_by_rows_and_bytes_despite_long_texts_and_duplicates(
    spark, tmp_path
):
    texts = [
        *(f"text {n}" for n in range(1200)),
        *(f"{n} ".ljust(5000, "x") for n in range(100)),
        *["same"] * 700,
    ]
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(n, text, "site", len(text)) for n, text in enumerate(texts)],
    )
    sharded_df = write_shards(
        docs, str(tmp_path / "shards"), DIMENSIONS, shards=4, runs=20
    )
    assignments = values(sharded_df, "shard", "slot", "run", "n_chars")
    assert [row[:2] for row in assignments] == [
        divmod(rank, 500) for rank in range(2000)
    ]

    row_counts, byte_counts = Counter(), Counter()
    for _, _, run, n_chars in assignments:
        row_counts[run] += 1
        byte_counts[run] += n_chars + 1
    assert max(row_counts.values()) <= 2 * row_counts.total() / 20 + 1
    assert max(byte_counts.values()) <= 2 * byte_counts.total() / 20 + 5001


def test_edge_case_rows_are_each_assigned_a_slot(spark, tmp_path):
    rows = [
        (None, None, None, None),
        (1, "", "a", 0),
        (1, "", "a", 0),
        (2, random_text(1, 50_000), "a", None),
    ]
    docs = with_clashing_columns(
        frame(spark, DOCUMENT_SCHEMA, rows), "shard", "slot", "before"
    )
    actual = write_shards(
        docs, str(tmp_path / "shards"), DIMENSIONS, shards=8
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.source, row.n_chars) for row in actual
    ) == Counter(rows)
    assert sorted((row.shard, row.slot) for row in actual) == [
        (0, 0),
        (2, 0),
        (4, 0),
        (6, 0),
    ]
    assert clashing_columns_preserved(actual)


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    path = str(tmp_path / "shards")
    assert (
        write_shards(
            frame(spark, DOCUMENT_SCHEMA, []), path, DIMENSIONS, shards=8
        ).count()
        == 0
    )
    assert files_in_box(spark, path, {}).count() == 0
