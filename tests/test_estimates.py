"""Validate the approximate aggregates against exact results and the duration model against held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from maintlens import plain_sql
from maintlens.diagnostics import costs
from maintlens.diagnostics import queries as diagnostics
from maintlens.log.updates import update_outcomes
from maintlens.plans import queries as plans
from maintlens.plans.duration_model import DurationModel
from tests.builders import NOW, at, frame, update
from tests.support import collect_by_key, run_sql, values

EXAMPLE_SCHEMA = """
    server string, duration_ms bigint, row_count bigint, page_count bigint, sample_percent bigint, is_heap bigint,
    modification_counter bigint
"""


@pytest.fixture(scope="module")
def succeeded(sample_dir):
    sql = "SELECT * EXCLUDE (field), try_cast(field['RowCount'] AS BIGINT) AS row_count FROM updates WHERE succeeded"
    return run_sql(sample_dir, plain_sql.inline_dependencies(sql)).to_pylist()


def test_percentiles_are_within_rank_error_bounds(spark, sample_dir, succeeded):
    durations = defaultdict(list)
    for row in sorted(
        (row for row in succeeded if row["duration_ms"] is not None),
        key=lambda row: row["duration_ms"],
    ):
        durations[row["server"]].append(row["duration_ms"])
        durations["*"].append(row["duration_ms"])
    percentiles = diagnostics.duration_percentiles(spark, sample_dir).collect()
    assert {row["server"] for row in percentiles} == set(durations)
    for row in percentiles:
        group = durations[row["server"]]
        assert (row["updates"], row["max_ms"], row["scope"] == "FLEET") == (
            len(group),
            group[-1],
            row["server"] == "*",
        )
        for name, quantile in costs.QUANTILES.items():
            assert row[name] in group
            assert bisect_right(group, row[name]) >= (quantile - 0.001) * len(group) - 1
            assert bisect_left(group, row[name]) <= (quantile + 0.001) * len(group) + 1


def test_distinct_counts_are_within_five_percent(spark, sample_dir, succeeded):
    keys_by_period = defaultdict(list)
    first_day = min(row["start_time"] for row in succeeded).date()
    for row in succeeded:
        day = row["start_time"].date()
        key = tuple(
            row[name]
            for name in (
                "server",
                "database_name",
                "schema_name",
                "object_name",
                "statistics_name",
            )
        )
        for period in (
            ("DAY", day),
            ("WEEK", day - timedelta(days=day.weekday())),
            ("ALL", first_day),
        ):
            keys_by_period[period].append(key)
    estimates = diagnostics.maintained_statistics_estimate(spark, sample_dir).collect()
    assert len(estimates) == len(keys_by_period)
    for row in estimates:
        keys = keys_by_period[row["grain"], row["period_start"]]
        assert row["updates"] == len(keys)
        assert row["statistics_estimate"] == pytest.approx(
            len(set(keys)), rel=0.05, abs=2
        )
        assert row["tables_estimate"] == pytest.approx(
            len({key[:4] for key in keys}), rel=0.05, abs=2
        )


def test_nulls_in_different_key_columns_count_as_distinct_statistics(spark):
    rows = [
        update("a", at(0), name="x.x.x.x") | {name: None}
        for name in ("schema_name", "object_name", "object_name")
    ]
    estimates = costs.maintained_statistics_estimate(
        update_outcomes(frame(spark, "command_log", rows))
    )
    assert values(estimates, "statistics_estimate") == [2, 2, 2]


def test_model_beats_median_baseline_on_held_out_days(spark, sample_dir, succeeded):
    examples = [
        row
        for row in succeeded
        if (row["duration_ms"] or 0) > 0 and (row["row_count"] or 0) > 0
    ]
    cutoff = NOW - timedelta(days=7)
    median = statistics.median(
        row["duration_ms"] for row in examples if row["start_time"] < cutoff
    )
    predictions = collect_by_key(
        plans.duration_model(spark, sample_dir), "log_id", "actual_ms", "predicted_ms"
    )
    assert set(predictions) == {
        row["log_id"] for row in examples if row["start_time"] >= cutoff
    }
    model_error = statistics.mean(
        abs(math.log(predicted / actual)) for actual, predicted in predictions.values()
    )
    baseline_error = statistics.mean(
        abs(math.log(median / actual)) for actual, _ in predictions.values()
    )
    assert model_error < 0.4 * baseline_error


def test_model_learns_size_and_server_speed_regardless_of_partitioning(spark):
    sizes = [1000 * 2**power for power in range(15)] * 20
    train_df = frame(
        spark,
        EXAMPLE_SCHEMA,
        [
            (name, size * slowdown // 100, size)
            for size in sizes
            for name, slowdown in (("fast", 1), ("slow", 4))
        ],
    )
    model = DurationModel.fit(train_df)
    assert DurationModel.fit(train_df.repartition(7)).weights == model.weights
    test_df = frame(
        spark,
        EXAMPLE_SCHEMA,
        [(name, None, 1_000_000) for name in ("fast", "slow", "new")],
    )
    predictions = collect_by_key(model.predict(test_df), "server", "predicted_ms")
    assert predictions == pytest.approx(
        {"fast": 10_000, "slow": 40_000, "new": 20_000}, rel=0.02
    )


@pytest.mark.parametrize("examples", [[], [("s1", 500, 100)]])
def test_predictions_are_positive_and_finite_for_edge_case_inputs(spark, examples):
    test_df = frame(
        spark,
        EXAMPLE_SCHEMA,
        [
            (None,),
            ("s1", 1, 2**62, 2**62, 2**62, 7, 2**62),
            ("s1", 1, -1, -1, 0, -1, -1),
        ],
    )
    predictions = values(
        DurationModel.fit(frame(spark, EXAMPLE_SCHEMA, examples)).predict(test_df),
        "predicted_ms",
    )
    assert len(predictions) == 3
    assert all(0 < predicted < math.inf for predicted in predictions)
