from maintlens.log.updates import parse_updates
from maintlens.workload import forced_plans, scores
from maintlens.workload.scores import PlanSelection
from tests.builders import NOW, at, frame, statistic, update
from tests.support import collect_by_key, values


def plan(plan_id, *tables):
    objects = "".join(
        f'<Op><Object Table="[{table}]" Database="[Db]" Schema="[dbo]"/></Op>'
        for table in tables
    )
    xml = f'<Plan><Object Table="[#temp]"/>{objects}</Plan>'
    return {
        "plan_id": plan_id,
        "server": "s1",
        "database_name": "Db",
        "is_forced": False,
        "plan_xml": xml,
    }


def runtime_row(plan_id, executions, cpu_ms, **columns):
    return {
        "plan_id": plan_id,
        "last_execution_time": at(0),
        "executions": executions,
        "cpu_ms": cpu_ms,
        **columns,
    }


def score_tables(spark, plans, intervals, **selection):
    return scores.compute_table_scores(
        frame(spark, "query_plans", plans),
        frame(spark, "plan_runtime", intervals),
        NOW,
        selection=PlanSelection(**selection),
    )


def test_scores_count_each_plan_once_per_table_and_derive_averages_from_totals(spark):
    waits = [
        {"wait_category": category, "wait_ms": ms}
        for category, ms in [(5, 1), (5, 2), (3, 99), (1, 7), (6, None)]
    ]
    intervals = [
        runtime_row(1, 60, 1000, waits=waits),
        runtime_row(1, 40, None),
        runtime_row(2, 400, 1000),
        runtime_row(2, 999, 999, last_execution_time=NOW),
        runtime_row(3, 99, 5000),
    ]
    actual = collect_by_key(
        score_tables(spark, [plan(1, "T", "t"), plan(2, "T"), plan(3, "T")], intervals),
        "metric",
        "score",
    )
    assert set(actual) == set(scores.METRICS)
    expected = {
        "CPU": 2000.0,
        "AVG_CPU": 4.0,
        "EXECUTIONS": 500.0,
        "WAITS": 3.0,
        "WAIT_CPU": 7.0,
        "READS": 0.0,
    }
    assert {metric: actual[metric] for metric in expected} == expected


def test_malformed_plan_counts_toward_top_plans_limit(spark):
    # The first plan's XML is deliberately truncated.
    plans = [
        plan(1) | {"plan_xml": plan(1, "a")["plan_xml"][:-3], "database_name": "DB"},
        plan(2, "b"),
        plan(3, "c"),
    ]
    intervals = [runtime_row(1, 100, 9), runtime_row(2, 100, 5), runtime_row(3, 100, 5)]
    for top_plans, expected_tables in ((2, ["b"]), (None, ["b", "c"])):
        scores_df = score_tables(spark, plans, intervals, top_plans=top_plans)
        assert (
            values(scores_df.filter("metric = 'CPU'"), "object_name") == expected_tables
        )


def test_cache_lookup_matches_on_metric_and_schema(spark):
    log = [
        update("a", at(0), name="Db.dbo.T.hit", QSMetric="CPU", QSPriorityBoost=0),
        update("a", at(1), name="Db.dbo.T.hit", QSMetric="READS", QSPriorityBoost=8),
        update(
            "a",
            at(0, days_ago=8),
            name="Db.dbo.T.expired",
            QSMetric="CPU",
            QSPriorityBoost=8,
        ),
    ]
    catalog = [
        statistic(1, "Db.dbo.T.hit"),
        statistic(2, "Db.dbo.T.expired"),
        statistic(3, "Db.ops.T.hit"),
    ]
    live_scores_df = score_tables(spark, [plan(1, "T")], [runtime_row(1, 100, 70)])
    updates_df = parse_updates(frame(spark, "command_log", log))
    result_df = scores.resolve_cached_scores(
        frame(spark, "stat_catalog", catalog),
        updates_df,
        live_scores_df,
        NOW,
        "CPU",
        168,
    )
    assert collect_by_key(result_df, "stat_id", "source", "score") == {
        1: ("CACHE", 0),
        2: ("LIVE", 70),
        3: ("NONE", 0),
    }


def test_failure_delta_counts_only_increases_for_manually_forced_plans_with_baseline(
    spark,
):
    snapshots_by_plan = {
        1: (1, 2, 5),
        2: (None, 0, 3),
        3: (1, 9, 0),
        4: (2, 0, 50),
        5: (1, None, 50),
    }
    rows = [
        (plan_id, "s1", "a", "Db", phase, forcing_type, count, f"reason {plan_id}")
        for plan_id, (forcing_type, *failure_counts) in snapshots_by_plan.items()
        for phase, count in zip(("BEFORE", "AFTER"), failure_counts)
        if count is not None
    ]
    result_df = forced_plans.failure_delta(
        frame(spark, "forced_plan_snapshots", rows * 2)
    )
    assert values(
        result_df, "failure_delta", "plans", "worst_plan_id", "failure_reason"
    ) == [(6, 2, 1, "reason 1")]
