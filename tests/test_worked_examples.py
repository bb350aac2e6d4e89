"""Test reports on small datasets against hand-calculated expected results."""

from datetime import date

import pytest

from maintlens.diagnostics import queries
from tests.builders import NOW, at, append_table_file, run, start, update
from tests.support import collect_by_key, values


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, *rows):
        append_table_file(tmp_path, "command_log", rows)
        return query(spark, str(tmp_path))

    return run_report


def test_progress_eta_requires_five_completed_updates(report):
    start_time = at(-60, days_ago=0)
    current_update = update("serial", start_time, ms=None)
    progress_df = report(
        queries.open_run_progress,
        start("serial", start_time),
        *[
            update("serial", start_time, ms=ms, QueueTotal=20, GlobalStatsDone=19)
            for ms in (100, 200, 300, 400, 500)
        ],
        current_update,
        start("worker", start_time, StatsInParallel="Y"),
        *[
            update("worker", start_time, ms=100, QueueTotal=20, GlobalStatsDone=18)
            for _ in range(5)
        ],
        start("young", at(days_ago=1)),
        *[update("young", start_time, QueueTotal=20) for _ in range(4)],
        start("too old", at(-1, days_ago=1)),
    )
    assert collect_by_key(
        progress_df, "run_label", "elapsed_ms", "current_log_id", "done", "eta_ms"
    ) == {
        "serial": (3_600_000, current_update["log_id"], 5, 15 * 300.0),
        "worker": (3_600_000, None, 18, 2 * 100.0),
        "young": (86_400_000, None, 4, None),
    }


def test_open_update_is_abandoned_after_run_end_or_one_day(report):
    recent_time = at(-1, days_ago=0)
    start_times = {
        "open": recent_time,
        "ended": recent_time,
        "no run": at(days_ago=1),
        "stale": at(-1, days_ago=1),
        "future": NOW,
    }
    rows = [
        update(label, start_time, ms=None) for label, start_time in start_times.items()
    ]
    result_df = report(
        queries.open_updates,
        start("open", recent_time),
        *run("ended", recent_time, recent_time),
        *rows,
    )
    assert collect_by_key(result_df, "run_label", "open_ms", "state") == {
        "open": (60_000, "RUNNING"),
        "ended": (60_000, "ABANDONED"),
        "no run": (86_400_000, "RUNNING"),
        "stale": (86_460_000, "ABANDONED"),
    }


def test_weekly_trend_compares_against_previous_non_empty_week(report):
    sunday = at(-1, days_ago=1)
    monday = at(days_ago=1)
    trend_df = report(
        queries.weekly_health_trend,
        *run(
            "a", at(days_ago=22), at(days_ago=22), StatsProcessed=10, StatsRemaining=4
        ),
        *run("b", sunday, monday, StatsProcessed=3, StatsRemaining=9),
        start("c", at(0)),
        start("d", monday),
    )
    columns = [
        "runs",
        "previous_week",
        "killed_change",
        "processed_change",
        "remaining_change",
    ]
    assert collect_by_key(trend_df, "week_start", *columns) == {
        date(2025, 3, 10): (1, None, None, None, None),
        date(2025, 3, 24): (2, date(2025, 3, 10), 1, -7, 5),
        date(2025, 3, 31): (1, date(2025, 3, 24), 0, None, None),
    }


def test_sample_rate_degradation_requires_last_successful_rate_below_first(report):
    degraded_updates = [
        update(None, at(n), SamplePercent=pct)
        for n, pct in enumerate([100, 20, None, 50, 50, 30])
    ]
    failed_update = update(None, at(9), SamplePercent=1) | {"error_number": 1222}
    recovered_updates = [
        update(None, at(n), name="Db.dbo.U.s", SamplePercent=pct)
        for n, pct in enumerate([50, 1, 50])
    ]
    result_df = report(
        queries.sample_rate_degradation,
        *degraded_updates,
        failed_update,
        *recovered_updates,
    )
    columns = [
        "object_name",
        "updates",
        "first_pct",
        "last_pct",
        "lowest_pct",
        "drops",
        "rises",
    ]
    assert values(result_df, *columns) == [("t", 5, 100, 30, 20, 2, 1)]


def test_contention_ranks_top_three_tables_and_totals_all_tables(report):
    timeout_cases = [
        ("now", "D"),
        ("soon", "D"),
        ("now", "C"),
        ("now", "B"),
        ("now", "A"),
        ("forever", "C"),
        ("unset", "C"),
    ]
    starts = [
        start(label, at(0), LockTimeout=timeout)
        for label, timeout in dict(now=0, soon=9, forever=-1).items()
    ]
    timeouts = [
        update(label, at(1), name=f"Db.dbo.{table}.s") | {"error_number": 1222}
        for label, table in timeout_cases
    ]
    other_rows = [
        start("unset", at(0)),
        *[update("now", at(1), name="Db.dbo.A.s") for _ in range(3)],
    ]
    result_df = report(queries.lock_timeout_contention, *starts, *timeouts, *other_rows)
    assert values(
        result_df,
        "contention_rank",
        "object_name",
        "runs_hit",
        "timeout_pct",
        "server_timeouts",
    ) == [
        (1, "d", 2, 100.0, 5),
        (2, "a", 1, 25.0, 5),
        (3, "b", 1, 100.0, 5),
    ]


def test_mop_up_pass_is_ineffective_only_with_at_least_one_minute_unused(report):
    def build_run(label, time_limit_seconds):
        return run(
            label, at(0), at(1), {"MopUpPass": "Y", "TimeLimit": time_limit_seconds}
        )

    result_df = report(
        queries.mop_up_effectiveness,
        *build_run("idle", 120),
        *build_run("tight", 119),
        *build_run("all mop-up", None),
        update("idle", at(0), FromMopUp=0, QualifyReason="MOP_UP"),
        update("all mop-up", at(0), ms=30, FromMopUp=1, PageCount=8),
        update("all mop-up", at(0), ms=12, FromMopUp=1),
    )
    columns = [
        "mop_up_updates",
        "mop_up_ms",
        "missing_page_count",
        "unused_ms",
        "priority_pass_empty",
        "ineffective",
    ]
    assert collect_by_key(result_df, "run_label", *columns) == {
        "idle": (0, 0, 0, 60_000, False, True),
        "tight": (0, 0, 0, 59_000, False, False),
        "all mop-up": (2, 42, 1, None, True, False),
    }


def test_workload_concentration_uses_latest_scored_update_per_statistic(report):
    latest_updates = [
        update(None, at(5), name=f"Db.dbo.T.s{n}", QSTotalCpuMs=ms)
        for n, ms in enumerate([50, 30] + [2] * 10)
    ]
    ignored_updates = [
        update(None, at(minute), name="Db.dbo.T.s0", QSTotalCpuMs=ms)
        for minute, ms in ((0, 999), (9, 0))
    ]
    result_df = report(
        queries.workload_concentration, *latest_updates, *ignored_updates
    )
    assert values(
        result_df, "statistics", "total_cpu_ms", "top10_pct", "statistics_for_80_pct"
    ) == [(12, 100, 96.0, 2)]


def test_suboptimal_parameters_counts_only_runs_with_all_parameters_logged(report):
    result_df = report(
        queries.suboptimal_parameters,
        start("old writer", at(0), Version="2.14"),
        start("earlier", at(1), TieredThresholds=0),
        start("latest", at(2), TieredThresholds=0, TimeLimit=7200),
    )
    assert collect_by_key(
        result_df, "rule", "runs", "runs_checked", "in_latest_run"
    ) == {
        "FLAT_THRESHOLD": (2, 2, True),
        "NO_TIME_LIMIT": (1, 2, False),
    }


def test_critical_table_pattern_matches_only_updates_from_runs_that_configure_it(
    report,
):
    result_df = report(
        queries.critical_table_coverage,
        start("a", at(0), CriticalTables="dbo.Ord%, DBO.ORD% ,dbo.Gone"),
        start("b", at(1), CriticalTables="dbo.ord%"),
        start("c", at(2), CriticalTables=" "),
        update("a", at(0), name="Db.dbo.Orders.s1", ProcessingPosition=1),
        update("a", at(0), name="Db.dbo.ORDERS.s1", ProcessingPosition=2),
        update("a", at(0), name="Db.dbo.OrderLines.s2", ProcessingPosition=6),
        update("b", at(1), name="Db.sales.Orders.s1"),
        update("c", at(2), name="Db.dbo.Gone.s1"),
    )
    columns = [
        "runs",
        "matched_updates",
        "matched_statistics",
        "covered_runs",
        "avg_position",
        "no_match",
    ]
    assert collect_by_key(result_df, "pattern", *columns) == {
        "dbo.ord%": (2, 3, 2, 1, 3.0, False),
        "dbo.gone": (1, 0, 0, 0, None, True),
    }
