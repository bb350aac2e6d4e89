import math
from collections import Counter
from itertools import product

import numpy as np

from maintlens.llm.embeddings import VectorSearchConfig, mark_near_duplicate_vectors
from maintlens.llm.multi_index import multi_sequence, normalize_rows
from tests.builders import frame
from tests.llm.corpus import clashing_columns_preserved, with_clashing_columns
from tests.support import values

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_multi_sequence_yields_all_cells_within_limit_in_distance_order():
    left, right = (sorted(np.random.default_rng(seed).random(9)) for seed in (1, 2))
    cells = sorted(
        product(range(9), repeat=2), key=lambda cell: left[cell[0]] + right[cell[1]]
    )
    assert list(multi_sequence(left, right, 0.9)) == [
        (row, col) for row, col in cells if left[row] + right[col] <= 0.9
    ]


def test_meets_recall_target_near_threshold_and_is_exact_for_dense_clusters(spark):
    rng = np.random.default_rng(1)

    def add_noise(centres, scale):
        return centres + scale * normalize_rows(rng.normal(size=centres.shape))

    base_vectors = normalize_rows(rng.normal(size=(1200, 32)))
    cluster = add_noise(
        np.repeat(normalize_rows(rng.normal(size=(1, 32))), 400, axis=0),
        rng.uniform(0, 0.3, (400, 1)),
    )
    vectors = np.vstack(
        [base_vectors, add_noise(base_vectors, 0.39), cluster, cluster[:20]]
    ).astype(np.float32)
    labels = np.append(np.arange(2400) % 2, np.zeros(420, int))
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    true_degrees = adjacency.sum(axis=1) - 1

    df = frame(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    marked = mark_near_duplicate_vectors(
        df, VectorSearchConfig(sample_rows=1000, tile_side=32)
    )
    _, degrees, components = np.array(
        values(marked, "vec_id", "n_links", "component_id")
    ).T
    assert (degrees <= true_degrees).all()
    assert true_degrees[:2400].sum() > 800
    assert degrees[:2400].sum() >= 0.95 * true_degrees[:2400].sum()
    assert (degrees[2400:] == true_degrees[2400:]).all() and set(components[2400:]) == {
        2400
    }
    assert adjacency[np.arange(2400), components[:2400]].all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    cases = [
        (10 + n, vector, 1, 0, 10 + n) for n, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [(1, [1.0, 0.0], 1, 3, 1)] * 2 + [
        (None, [3e38, 1e37], 1, 3, 1),
        (2, [2.0, -0.0], 1, 3, 1),
    ]
    cases += [
        (3, [1.0, 0.0], 2, 0, 3),
        (4, [1.0, 0.0], None, 0, 4),
        (5, [1.0, 0.0], None, 0, 5),
    ]
    cases += [
        (6, [1.0] + [0.0] * 4000, 1, 1, 6),
        (7, [2.0] + [0.0] * 4000, 1, 1, 6),
        (8, [0.0, 1.0], 1, 0, 8),
    ]
    rows = with_clashing_columns(
        frame(spark, EMBEDDING_SCHEMA, [case[:3] for case in cases]), "kept", "group"
    )
    rows = mark_near_duplicate_vectors(rows).collect()
    actual = Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in rows
    )
    assert actual == Counter(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, _, _, n_links, component_id in cases
    )
    assert clashing_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicate_vectors(frame(spark, EMBEDDING_SCHEMA, [])).count() == 0
