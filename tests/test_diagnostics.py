"""Edge case tests for the health reports."""

import pytest

from maintlens.diagnostics import (
    concurrency,
    configuration,
    efficacy,
    failures,
    health,
    query_impact,
    run_reports,
)
from maintlens.diagnostics.thresholds import Thresholds
from maintlens.log.runs import assemble_runs
from maintlens.log.updates import parse_updates
from tests.builders import NOW, at, frame, run, server, start, update
from tests.support import collect_by_key, values

PARALLEL_PARAMS = {"StatsInParallel": "Y"}
FAILED = {"error_number": 1222}


def parsed(spark, rows):
    log_df = frame(spark, "command_log", rows)
    return assemble_runs(log_df), parse_updates(log_df)


def test_null_count_is_not_treated_as_zero(spark):
    rows = [
        *run("failed", at(0), at(1), StatsFailed=2, StopReason=None),
        *run("idle", at(0), at(1), StatsFound=3, StatsProcessed=0),
        *run("unknown", at(0), at(1), StatsFound=3),
    ]
    assert collect_by_key(
        run_reports.run_outcomes(parsed(spark, rows)[0]),
        "run_label",
        "status",
        "message",
    ) == {
        "failed": ("ERROR", "Failed: 2 stat(s), ? remaining (?)"),
        "idle": ("ERROR", "No stat(s) processed (COMPLETED)"),
        "unknown": ("SUCCESS", "All ? stat(s) updated successfully"),
    }


def test_back_to_back_parallel_workers_form_one_group(spark, as_on_a_cluster):
    summary = {
        "StopReason": "PARALLEL_COMPLETE",
        "StatsFound": 80,
        "StatsProcessed": 1,
        "StatsRemaining": 5,
    }
    rows = [
        row
        for step in range(40)
        for row in run(
            f"w{step:02d}", at(step), at(step + 1), PARALLEL_PARAMS, **summary
        )
    ]
    rows += run("serial bridge", at(39), at(60)) + run(
        "alone", at(50), at(51), PARALLEL_PARAMS, **summary
    )
    runs, _ = parsed(spark, rows)
    assert collect_by_key(
        concurrency.worker_groups(runs), "first_run_label", "workers"
    ) == {"w00": 40, "alone": 1}
    completion = collect_by_key(
        concurrency.run_completion(runs), "run_label", "basis", "completion_pct"
    )
    assert (completion["w39"], completion["alone"]) == (
        ("GROUP", 50.0),
        ("GROUP", 1.25),
    )


def test_overlap_counts_match_overlapping_pairs(spark):
    rows = [
        *run("a", at(0), at(10)),
        *run("same start", at(0), at(0), PARALLEL_PARAMS),
        *run("touches", at(10), at(20), PARALLEL_PARAMS),
        *run("fellow worker", at(15), at(16), PARALLEL_PARAMS),
        *run("killed", at(1), at(30), StopReason="KILLED"),
    ]
    runs, _ = parsed(spark, rows)
    assert values(
        concurrency.overlapping_runs(runs),
        "first_run",
        "second_run",
        "overlap_ms",
        "both_parallel",
    ) == [
        ("a", "same start", 0, False),
        ("a", "touches", 0, False),
        ("touches", "fellow worker", 60_000, True),
    ]
    assert sum(values(concurrency.unintended_overlaps(runs), "clashes")) == 2


def test_silent_noop_requires_no_concurrent_work_on_server(spark):
    noop_counts = {"StatsFound": 5, "StatsProcessed": 0}
    rows = [
        *run("silent", at(0), at(1), **noop_counts),
        update("elsewhere", at(0)) | {"server": "s2"},
        update("silent", at(0)) | {"error_message": "SKIPPED: gone"},
        *run("worker", at(10), at(20), StatsFound=5, StatsProcessed=5),
        *run("late joiner", at(20), at(21), **noop_counts),
        *run("beside an update", at(30), at(31), **noop_counts),
        update(None, at(31)),
        *run("unknown", at(40), at(41), StatsFound=5),
        *run("secondary", at(50), at(51), StopReason="AG_SECONDARY", StatsFound=0),
    ]
    assert collect_by_key(
        health.silent_noop_runs(*parsed(spark, rows)), "run_label", "verdict"
    ) == {
        "silent": "SILENT_NOOP_RUN",
        "unknown": "NOOP_UNCONFIRMED",
        "secondary": "AG_SECONDARY_BY_DESIGN",
    }


@pytest.mark.parametrize(("limit", "exhausted"), [(80, False), (79, True)])
def test_exhaustion_threshold_is_exclusive(spark, limit, exhausted):
    rows = [
        row
        for index in range(4)
        for row in run(f"r{index}", at(0), at(1), StopReason="TIME_LIMIT")
    ]
    shares = health.stop_reason_shares(
        parsed(spark, [*rows, start("killed", at(0))])[0],
        Thresholds(exhaustion_pct=limit),
    )
    assert collect_by_key(
        shares, "stop_reason", "share_pct", "time_limit_exhausted"
    ) == {
        "TIME_LIMIT": (80.0, exhausted),
        "KILLED": (20.0, False),
    }


def test_throughput_compares_two_adjacent_windows(spark):
    minutes = {7: 4, 14: 2, 14.001: 500}
    rows = [
        row
        for days_ago, duration in minutes.items()
        for row in run(
            str(days_ago), at(0, days_ago), at(duration, days_ago), StatsProcessed=60
        )
    ]
    result_df = health.degrading_throughput(parsed(spark, rows)[0], NOW)
    assert values(
        result_df, "recent_sec_per_stat", "prior_sec_per_stat", "severity"
    ) == [(4.0, 2.0, "WARNING")]


def test_killed_runs_do_not_end_a_backlog_streak(spark):
    remaining = [9, None, 1, 2, 3]
    rows = [
        row
        for index, count in enumerate(remaining)
        for row in run(f"r{index}", at(index), at(index), StatsRemaining=count)
    ]
    runs, _ = parsed(spark, [*rows, start("killed", at(3.5))])
    assert values(health.stale_backlog(runs), "current_streak", "verdict") == [
        (3, "STALE_BACKLOG")
    ]


def test_unfinished_updates_end_a_failure_streak_but_skipped_updates_do_not(spark):
    outcomes = [
        FAILED,
        FAILED,
        {"end_time": None},
        FAILED,
        {"error_message": "SKIPPED: x"},
        FAILED,
        FAILED,
        {},
        FAILED,
    ]
    attempts = [
        update("a", at(minute)) | outcome for minute, outcome in enumerate(outcomes)
    ]
    streaks = failures.failure_streaks(*parsed(spark, [start("a", at(0)), *attempts]))
    actual = values(
        streaks, "failures", "streaks", "longest_streak", "first_log_id", "elevated"
    )
    assert actual == [(6, 3, 3, attempts[3]["log_id"], True)]


def test_cpu_change_applies_minimum_baseline_cap_and_trend_thresholds(spark):
    cpu = {
        "tiny": (2, 5000),
        "huge": (100, 9000),
        "edge": (1000, 950),
        "better": (1000, 949),
    }
    rows = [start("a", at(0)), start("b", at(10))]
    for name, (first, last) in cpu.items():
        rows += [
            update("a", at(1), name=f"d.s.t.{name}", QSTotalCpuMs=first),
            update("b", at(11), name=f"D.S.T.{name}", QSTotalCpuMs=last),
        ]
    runs, updates = parsed(spark, rows)
    assert collect_by_key(
        query_impact.cpu_correlation(runs, updates),
        "statistics_name",
        "cpu_change_pct",
        "cpu_trend",
    ) == {
        "tiny": (None, None),
        "huge": (1000.0, "DEGRADING"),
        "edge": (-5.0, "STABLE"),
        "better": (-5.1, "IMPROVING"),
    }
    status = query_impact.cpu_trend_status(
        frame(spark, "fleet_servers", [server(), server("idle")]), runs, updates
    )
    assert collect_by_key(
        status, "server", "median_change_pct", "data_status", "trend"
    ) == {
        "s1": (-5.0, "AVAILABLE", "STABLE"),
        "idle": (None, "UNAVAILABLE", "[NO DATA]"),
    }


def test_switch_to_query_store_order_requires_different_prior_sort_order(spark):
    sort_orders = ["QUERY_STORE", "ROWS", None, "QUERY_STORE", "ROWS", "QUERY_STORE"]
    rows = [
        start(f"r{index}", at(index), SortOrder=order)
        for index, order in enumerate(sort_orders)
    ]
    actual = collect_by_key(
        efficacy.priority_inflection(*parsed(spark, rows)),
        "period",
        "switch_run",
        "runs",
    )
    assert actual == {"BEFORE": ("r3", 2), "AFTER": ("r3", 3)}


def test_parameter_changes_skip_old_versions_and_compare_as_strings(spark):
    rows = [
        start("a", at(0), TimeLimit=60, CriticalTables=""),
        start("old", at(1), Version="2.9.1", TimeLimit=1),
        start("b", at(2), TimeLimit=" 60 "),
        start("c", at(3), TimeLimit="060", Preset="NIGHTLY"),
    ]
    changes = configuration.parameter_change_history(parsed(spark, rows)[0])
    assert values(
        changes, "parameter", "previous_run", "old_value", "new_value", "server_changes"
    ) == [
        ("Preset", "b", None, "NIGHTLY", 2),
        ("TimeLimit", "b", "60", "060", 2),
    ]


def test_thresholds_must_be_positive():
    with pytest.raises(ValueError, match="top_n"):
        Thresholds(top_n=0)
