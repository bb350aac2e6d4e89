import random
from itertools import combinations, pairwise
from pathlib import Path

from pyspark.sql import functions as F

from maintlens.llm.buckets import crossing_pairs
from maintlens.llm.components import connected_components
from maintlens.llm.scratch import Scratch
from maintlens.workspace import get_checkpoint_dir
from tests.builders import frame
from tests.support import collect_by_key, values


def test_shuffled_chain_star_and_clique_each_form_one_component(spark):
    nodes = random.Random(1).sample(range(1000), 160)
    chain = nodes[:50]
    star = nodes[50:150]
    clique = nodes[150:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *combinations(clique, 2),
        (5000, 5000),
    ]
    with Scratch(spark, "test-graph") as scratch:
        actual = connected_components(
            frame(spark, "a bigint, b bigint", edges * 2), scratch
        )
        actual = collect_by_key(actual, "node", "component")
    assert actual == {
        node: min(component)
        for component in (chain, star, clique)
        for node in component
        if node != min(component)
    }
    assert not list(Path(get_checkpoint_dir(spark)).glob("test-graph-*"))


def test_tiling_emits_each_cross_component_pair_once(spark):
    members = [
        (node % 2, node, 0 if node < 30 else node // 3) for node in range(50)
    ] + [(7, 1, 0), (7, 2, 0)]
    df = frame(spark, "bucket int, node bigint, component bigint", members)
    actual = values(crossing_pairs(df, F.lit(True), tile_side=4), "node", "other")
    expected = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected
