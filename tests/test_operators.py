"""Test the distributed operators against brute-force reference implementations on skewed data."""

import random
import re
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from maintlens.operators import joins, ordered
from maintlens.operators.budget import first_fit
from maintlens.operators.groups import top_n, with_group_totals
from maintlens.operators.joins import interval_join, prefilter_by_keys, skew_join
from maintlens.operators.ordered import POSITION_COLUMN, OrderedGroups
from tests.builders import NOW, frame
from tests.support import collect_by_key, physical_plan, settings, values

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", "c", None]


@pytest.fixture(params=["one slice", "many slices"])
def any_slicing(request):
    if request.param == "many slices":
        request.getfixturevalue("as_on_a_cluster")


def test_ordered_scan_matches_brute_force(spark, any_slicing):
    rng = random.Random(1)
    rows = [
        (index, rng.choice(SKEWED_KEYS), rng.choice([None] * 30 + [-3, 0, 5, 40]))
        for index in range(600)
    ]
    measures = {
        "place": ordered.row_number(),
        "recency": ordered.recency(),
        "size": ordered.group_size(),
        "total": ordered.group_sum("value"),
        "through": ordered.running_sum("value"),
        "before": ordered.preceding_sum("value"),
        "highest": ordered.preceding_max("value"),
        "previous": ordered.previous_non_null("value"),
        "latest": ordered.forward_fill("value"),
    }
    expected = {}
    for index, key, value in rows:
        group = [row for row in rows if row[1] == key]
        row_num = sum(row[0] <= index for row in group)
        preceding = [row[2] for row in group[: row_num - 1] if row[2] is not None]
        previous = preceding[-1] if preceding else None
        counts = (row_num, len(group) - row_num + 1, len(group))
        sums = (
            sum(row[2] or 0 for row in group),
            sum(preceding) + (value or 0),
            sum(preceding),
        )
        expected[index] = (
            *counts,
            *sums,
            max(preceding, default=None),
            previous,
            previous if value is None else value,
        )
    result_df = ordered.scan(
        frame(spark, "id int, key string, value int", rows), ["key"], ["id"], **measures
    )
    assert collect_by_key(result_df, "id", *measures) == expected


def test_skewed_group_is_distributed_across_partitions(spark, as_on_a_cluster):
    df = spark.range(8000).withColumn("key", F.least(F.col("id"), F.lit(100)))
    partition_sizes = values(
        OrderedGroups.of(df, ["key"], ["id"])
        .rows.groupBy(F.shiftright(POSITION_COLUMN, 33))
        .count(),
        "count",
    )
    assert max(partition_sizes) < 8000 / 4


def test_row_number_handles_no_group_keys_and_empty_input(spark, any_slicing):
    assert values(
        ordered.with_row_number(spark.range(50), [], [F.desc("id")], "n"), "id", "n"
    ) == [(i, 50 - i) for i in range(50)]
    assert ordered.with_row_number(spark.range(0), [], ["id"], "n").count() == 0


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_is_exact_for_small_and_large_counts(spark, count):
    df = spark.range(4000).withColumn("key", F.col("id") % 2)
    top_df = top_n(df, ["key"], ["id"], count, "rank")
    assert values(top_df, "id", "rank") == [
        (index, index // 2 + 1) for index in range(2 * count)
    ]


def test_small_top_n_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        top_n(
            spark.range(99).withColumn("key", F.col("id") % 2),
            ["key"],
            ["id"],
            3,
            "rank",
        )
    )
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_group_totals_are_added_to_every_row(spark):
    df = frame(spark, "key string, value int", [("a", 1), ("a", 2), ("b", 5)])
    assert values(
        with_group_totals(df, ["key"], total=F.sum("value")), "value", "total"
    ) == [(1, 3), (2, 3), (5, 5)]


def test_skew_join_splits_skewed_partition_between_aggregations(spark, as_on_a_cluster):
    facts_df = spark.range(0, 60_000, numPartitions=8).select(
        F.least("id", F.lit(500)).alias("key"), F.rand(1).alias("x")
    )
    totals_df = facts_df.groupBy("key").agg(F.sum("x").alias("total"))
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, small_partition_conf):
        shares_df = (
            skew_join(facts_df, totals_df, ["key"])
            .groupBy("key")
            .agg(F.sum(F.col("x") / F.col("total")))
        )
        assert [row[1] for row in shares_df.collect()] == pytest.approx([1.0] * 501)
        assert "skew=true" in physical_plan(shares_df)


@pytest.mark.parametrize("fold_limit", [10_000, 12])
def test_first_fit_matches_sequential_reference(spark, as_on_a_cluster, fold_limit):
    rng = random.Random(2)
    budgets = {
        "hot": 900,
        "tight": 7,
        "zero": 0,
        "negative": -1,
        "unlimited": None,
        "alternating": 64,
    }
    items = [
        (key, rng.choice([0, 1, 2, 3, 9, 40, 400, 1000]))
        for key in ["hot"] * 300 + list(budgets)[1:5] * 20
    ]
    items += [
        ("alternating", cost)
        for remaining in range(64, 0, -1)
        for cost in (1, remaining)
    ]
    rows = [(index, key, cost, budgets[key]) for index, (key, cost) in enumerate(items)]

    remaining, expected = dict(budgets), {}
    for index, key, cost, budget in rows:
        expected[index] = budget is None or cost <= remaining[key]
        if expected[index] and budget is not None:
            remaining[key] -= cost
    groups = OrderedGroups.of(
        frame(spark, "id int, key string, cost bigint, budget bigint", rows),
        ["key"],
        ["id"],
    )
    assert (
        collect_by_key(
            first_fit(groups, "cost", "budget", fold_limit).rows, "id", "fits"
        )
        == expected
    )


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(3)

    def random_timestamp():
        return NOW + timedelta(seconds=rng.randrange(-(10 ** rng.randrange(1, 8)), 10))

    points = [
        (index, rng.choice(SKEWED_KEYS), random_timestamp()) for index in range(300)
    ]
    intervals = [
        (index, rng.choice(SKEWED_KEYS), random_timestamp(), random_timestamp())
        for index in range(300)
    ]
    intervals += [
        (300, "a", datetime(1900, 1, 1), datetime(9999, 1, 1)),
        (301, "hot", NOW, NOW),
        (302, "hot", NOW, None),
    ]
    joined_df = interval_join(
        frame(spark, "point int, key string, time timestamp_ntz", points),
        frame(
            spark,
            "span int, key string, opens timestamp_ntz, closes timestamp_ntz",
            intervals,
        ),
        ["key"],
        "time",
        "opens",
        "closes",
    )
    assert values(joined_df, "point", "span") == [
        (point_id, interval_id)
        for point_id, point_key, timestamp in points
        for interval_id, interval_key, start_time, end_time in intervals
        if point_key
        and point_key == interval_key
        and end_time
        and start_time <= timestamp <= end_time
    ]


def random_texts(
    seed: int, alphabet: str, count: int, max_length: int
) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    keyed_texts = {
        (
            rng.choice(SKEWED_KEYS[:7]),
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length))),
        )
        for _ in range(count)
    }
    return [
        (index, *keyed_text) for index, keyed_text in enumerate(sorted(keyed_texts))
    ]


@pytest.mark.parametrize("buckets, most_left", [(16, 500), (1 << 20, 30)])
def test_prefilter_by_keys_reduces_rows_without_false_negatives(
    spark, monkeypatch, buckets, most_left
):
    monkeypatch.setattr(joins, "_SIEVE_BUCKETS", buckets)
    large_df = spark.range(1000).withColumn("key", F.col("id") % 100)
    candidate_ids = values(
        prefilter_by_keys(
            large_df, frame(spark, "key bigint", zip([3, 3, 50, 99, None])), ["key"]
        ),
        "id",
    )
    assert [n for n in candidate_ids if n % 100 in (3, 50, 99)] == [
        n for n in range(1000) if n % 100 in (3, 50, 99)
    ]
    assert len(candidate_ids) <= most_left
