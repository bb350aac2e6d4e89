import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from maintlens import plain_sql
from maintlens.diagnostics import dashboard, envelope, health, history, queries
from maintlens.diagnostics.catalog import ADVISORY_CHECKS, HEALTH_CHECKS
from maintlens.diagnostics.findings import UPDATE_COLUMNS, HealthChecks
from maintlens.diagnostics.recommended import recommended_config
from maintlens.diagnostics.scores import WEIGHTS, category_scores, letter_grade
from maintlens.diagnostics.thresholds import Thresholds
from maintlens.log.parsed import RawLog
from maintlens.log.queries import command_log_ingest
from maintlens.sources.store import Publication
from tests.builders import NOW, at, append_table_file, frame, run, server, start, update
from tests.support import (
    assert_same_rows,
    collect_by_key,
    plans_written,
    run_sql,
    find_scratch_scans,
    values,
)

SET_REPORTS = {
    1: "executive_dashboard",
    2: "diagnostic_findings",
    3: "run_health_summary",
    4: "run_detail",
    5: "top_tables",
    6: "failing_statistics",
    7: "long_running_statistics",
    8: "parameter_change_history",
    10: "efficacy_weekly_trend",
    11: "efficacy_run_detail",
    12: "high_cpu_positions",
    13: "cpu_correlation",
}


def make_health_checks(spark, rows, thresholds=Thresholds()):
    return HealthChecks(
        RawLog(frame(spark, "command_log", rows)).parsed(UPDATE_COLUMNS),
        NOW,
        thresholds,
    )


def test_category_scores_are_monotonic(spark):
    measures_df = spark.range(-10, 2000).select((F.col("id") / 2).alias("measure"))
    scored_df = measures_df.withColumns(
        category_scores(dict.fromkeys(WEIGHTS, F.col("measure")))
    )
    for category in WEIGHTS:
        scores = [score for _, score in values(scored_df, "measure", category)]
        assert scores == sorted(scores, reverse=category == "SPEED")
        assert 0 <= min(scores) < max(scores) == 100


def test_letter_grades(spark):
    grades = collect_by_key(
        spark.range(101).withColumn("grade", letter_grade("id")), "id", "grade"
    )
    assert [grades[score] for score in (100, 90, 86, 75, 55, 50, 39, 0)] == list(
        "AABBCDFF"
    )


def test_overall_score_is_weighted_mean_rounded_half_up(spark, sample_dir):
    scores_by_server = defaultdict(dict)
    for row in queries.executive_dashboard(spark, sample_dir).collect():
        scores_by_server[row["server"]][row["category"]] = row["weight"] * row["score"]
    for weighted_scores in scores_by_server.values():
        assert (
            weighted_scores.pop("OVERALL")
            == (sum(weighted_scores.values()) + 50) // 100 * 100
        )


def test_management_dashboard_shows_overrides_and_capped_budget(spark):
    log = RawLog(
        frame(
            spark,
            "command_log",
            run(
                "a",
                at(0),
                at(1),
                StopReason="TIME_LIMIT",
                StatsFound=10,
                StatsProcessed=2,
            ),
        )
    )
    servers_df = frame(
        spark,
        "fleet_servers",
        [
            server(
                grade_overrides="completion=b, SPEED=IGNORE", grade_weights="WORKLOAD=0"
            )
        ],
    )
    dashboard_df = dashboard.management_dashboard(
        servers_df, health.compute_run_metrics(log.runs, log.updates)
    )
    actual = collect_by_key(dashboard_df, "category", "score", "grade", "headline")
    assert actual["COMPLETION"] == (
        20,
        "B",
        "[OVERRIDE: B] Runs process 20% of the statistics they find. [!] budget-capped, not workload-complete",
    )
    assert actual["SPEED"][:2] == actual["WORKLOAD FOCUS"][:2] == (0, "-")
    assert actual["OVERALL"] == (
        56,
        "C",
        "Statistics maintenance scores 56 out of 100. [Overrides active]",
    )


def test_findings_apply_thresholds_and_report_worst_case(spark):
    rows = [
        *run("a", at(0), at(9)),
        *[
            update("a", at(1), name="Db.dbo.T.flaky") | {"error_number": 1205}
            for _ in range(2)
        ],
        update("a", at(2), ms=90_000, name="O'Hare.dbo.T.slow"),
        update("a", at(3), ms=70_000, name="Db.dbo.T.slowish"),
    ]
    checks = make_health_checks(
        spark, rows, Thresholds(repeated_failures=2, long_running_minutes=1)
    )
    findings = collect_by_key(
        checks.findings(), "category", "severity", "hits", "evidence", "example_call"
    )
    assert findings["REPEATED_FAILURES"][:3] == (
        "CRITICAL",
        1,
        "db.dbo.t.flaky failed 2 times, last with error 1205",
    )
    assert findings["LONG_RUNNING_STATS"] == (
        "WARNING",
        2,
        "o'hare.dbo.t.slow takes 1.5 minutes on average",
        "EXECUTE dbo.run_stats_upkeep @Databases = N'o''hare', @LongRunningThresholdMinutes = 1;",
    )
    assert set(findings) == {
        "REPEATED_FAILURES",
        "LONG_RUNNING_STATS",
        "UNUSED_FEATURES",
    }


@pytest.mark.parametrize(
    ("report", "catalog"),
    [
        (queries.diagnostic_findings, HEALTH_CHECKS),
        (queries.advisory_findings, ADVISORY_CHECKS),
    ],
)
def test_sample_data_triggers_every_check_with_populated_fields(
    spark, sample_dir, report, catalog
):
    findings = report(spark, sample_dir).collect()
    assert {row["category"] for row in findings} == set(catalog)
    assert all(
        row["finding"]
        and row["evidence"]
        and row["recommendation"]
        and row["severity_rank"]
        for row in findings
    )


def test_silent_noop_runs_suppress_parallel_recommendation(spark):
    run_params = [
        {"TimeLimit": limit, "SortOrder": "ROWS"} for limit in (600, 600, 599)
    ]
    rows = [
        row
        for day, params in enumerate(run_params)
        for row in run(
            f"r{day}", at(day), at(day), params, StatsProcessed=1, StatsRemaining=4
        )
    ]
    rows += run("noop", at(-9), at(-8), StatsFound=4, StatsProcessed=0)
    (row,) = recommended_config(make_health_checks(spark, rows)).collect()
    assert (
        row["run_label"],
        row["time_limit"],
        row["stats_in_parallel"],
        row["conflict"],
    ) == ("r2", 600, None, True)
    comment, call = row["call_text"].splitlines()
    assert comment.startswith("/* CONFLICT")
    assert (
        call == "EXECUTE dbo.run_stats_upkeep @TimeLimit = 600, @SortOrder = N'ROWS';"
    )


def test_history_preserves_run_state_as_of_capture_time(spark, tmp_path):
    rows = [
        *run("early", at(0), at(1), StatsFound=4, StatsProcessed=4),
        update("early", at(0), QSTotalCpuMs=5),
        *run("straddles", at(50), at(70), StatsFound=4, StatsProcessed=4),
        *run("later", at(100), at(101), StatsFound=4, StatsProcessed=1),
    ]
    history_table = history.history_table(spark, tmp_path)
    history.capture_history(frame(spark, "command_log", rows), history_table, at(60))
    rows += [
        start("arrived late", at(20)),
        start("arrived late", at(20)) | {"server": "s2"},
    ]
    history.capture_history(frame(spark, "command_log", rows), history_table, NOW, NOW)
    assert history_table.version() == 2

    columns = [
        "server",
        "run_label",
        "captured_at",
        "is_killed",
        "completion_pct",
        "coverage_pct",
        "overall_grade",
    ]
    assert values(history_table.read(), *columns) == [
        ("s1", "early", at(60), False, 100.0, 100.0, "A"),
        ("s1", "later", NOW, False, 25.0, None, "C"),
        ("s1", "straddles", at(60), True, None, None, "F"),
        ("s2", "arrived late", NOW, True, None, None, "F"),
    ]
    trend_df = history.run_score_trend(history_table.read().filter("server = 's1'"))
    assert values(trend_df, "recency", "health_score", "score_change") == [
        (1, 55, 32),
        (2, 23, -77),
        (3, 100, None),
    ]


def test_incremental_history_capture_uses_per_server_watermarks(
    spark, sample_dir, tmp_path
):
    cutoff = NOW - timedelta(days=14)
    initial_log = pq.read_table(
        f"{sample_dir}/command_log.parquet", filters=[("start_time", "<", cutoff)]
    )
    append_table_file(tmp_path, "command_log", initial_log.to_pylist())
    expected = {}
    for captured_at, data_dir in ((cutoff, tmp_path), (NOW, sample_dir)):
        watermarks = dict(
            sorted((row["server"], row["start_time"]) for row in expected.values())
        )
        for row in run_sql(
            data_dir, plain_sql.load_statements()["runs_with_totals"]
        ).to_pylist():
            if row["start_time"] > watermarks.get(row["server"], datetime.min):
                captured_row = row | {
                    "captured_at": captured_at,
                    "completion_pct": row["own_completion_pct"],
                }
                expected.setdefault((row["server"], row["run_label"]), captured_row)
    history_df = queries.health_history_append(spark, sample_dir).drop(
        "health_score", "overall_grade"
    )
    assert_same_rows(
        history_df,
        pa.table(
            {
                name: [row[name] for row in expected.values()]
                for name in history_df.columns
            }
        ),
    )


def test_envelope_contains_every_report_for_lookback_window(
    spark, sample_dir, tmp_path
):
    filters = [("start_time", ">=", NOW - timedelta(days=30)), ("start_time", "<", NOW)]
    append_table_file(
        tmp_path,
        "command_log",
        pq.read_table(f"{sample_dir}/command_log.parquet", filters=filters).to_pylist(),
    )
    union_sql = " UNION ALL ".join(
        f"SELECT server, {set_id} FROM {report}"
        for set_id, report in SET_REPORTS.items()
    )
    expected = Counter(
        zip(
            *run_sql(tmp_path, plain_sql.inline_dependencies(union_sql))
            .to_pydict()
            .values()
        )
    )

    summary = queries.server_diagnostic(spark, sample_dir, f"{tmp_path}/out").collect()
    assert {
        (row["server"], row["set_id"]): row["data_rows"]
        for row in summary
        if row["data_rows"]
    } == expected
    assert set(Counter(row["server"] for row in summary).values()) == {13}

    row_nums_by_set = defaultdict(list)
    for row in Publication(spark, tmp_path / "out").read(envelope.ENVELOPE).collect():
        assert isinstance(json.loads(row["row_data"]), dict)
        row_nums_by_set[row["server"], row["set_id"]].append(row["row_num"])
    assert all(
        sorted(row_nums) == list(range(1, len(row_nums) + 1))
        for row_nums in row_nums_by_set.values()
    )


def test_markers_distinguish_unavailable_from_empty_and_rerun_overwrites_them(
    spark, tmp_path
):
    log = RawLog(
        frame(
            spark,
            "command_log",
            [*run("a", at(0), at(1)), update(None, at(0)) | {"server": "idle"}],
        )
    )
    servers_df = frame(spark, "fleet_servers", [server(), server("idle")])
    summary_df = envelope.publish_diagnostic(log, servers_df, tmp_path, NOW)
    statuses = {
        row[:2]: row[2:]
        for row in values(
            summary_df, "server", "set_id", "data_rows", "data_status", "reason"
        )
    }
    assert statuses["idle", 5] == (0, "UNAVAILABLE", "NO_COMMANDLOG_DATA")
    assert (statuses["s1", 4], statuses["s1", 13]) == (
        (1, "AVAILABLE", None),
        (0, "EMPTY", None),
    )

    envelope_rows = values(
        Publication(spark, tmp_path).read(envelope.ENVELOPE),
        "server",
        "set_id",
        "row_data",
    )
    payloads = {
        (name, set_id): json.loads(text) for name, set_id, text in envelope_rows
    }
    assert payloads["idle", 9] == {
        "DataStatus": "UNAVAILABLE",
        "Reason": "NO_COMMANDLOG_DATA",
        "ResultSetName": "ObfuscationMap",
    }
    assert payloads["s1", 13]["Reason"].startswith("[NO DATA]")
    assert payloads["s1", 4]["stats_found"] is None

    envelope.publish_diagnostic(
        log, servers_df, tmp_path, NOW, envelope.DiagnosticOptions(expert_mode=False)
    )
    assert set(
        values(Publication(spark, tmp_path).read(envelope.ENVELOPE), "set_id")
    ) == {1, 2}
    with pytest.raises(ValueError, match="at least 14"):
        envelope.publish_diagnostic(
            log, servers_df, tmp_path, NOW, envelope.DiagnosticOptions(days_back=13)
        )


def test_diagnostic_with_advisories_and_custom_grades_scans_raw_log_at_most_once(
    spark, tmp_path
):
    timeouts = [
        update("a", at(1), name=f"Db.dbo.T{n}.s") | {"error_number": 1222}
        for n in range(5)
    ]
    append_table_file(
        tmp_path,
        "command_log",
        [*run("a", at(0), at(2), {"LockTimeout": 5}), *timeouts],
    )
    append_table_file(tmp_path, "fleet_servers", [server(grade_overrides="SPEED=D")])
    command_log_ingest(spark, str(tmp_path), f"{tmp_path}/typed")
    options = envelope.DiagnosticOptions(
        expert_mode=False, with_advisories=True, custom_grading=True
    )

    for log_dir, expected_scans in ((None, 1), (f"loaded:{tmp_path}/typed", 0)):
        with plans_written(spark) as plans:
            queries.server_diagnostic(
                spark,
                str(tmp_path),
                f"{tmp_path}/out",
                contents=options,
                log_dir=log_dir,
            )
        assert "".join(plans).count("command_log.parquet") == expected_scans
        rows = map(
            json.loads,
            values(envelope.read_envelope(spark, f"{tmp_path}/out"), "row_data"),
        )
        by_category = {row["category"]: row for row in rows}
        assert by_category["LOCK_TIMEOUT_INEFFECTIVE"]["hits"] == 5
        assert by_category["SPEED"]["headline"].startswith("[OVERRIDE: D]")


def test_diagnostic_prunes_log_partitions_and_aggregates_statistics_once(
    spark, tmp_path
):
    slow_update = update("a", at(1), 700_000, QSTotalCpuMs=200)
    rows = [
        *run("a", at(0), at(30), {"TimeLimit": 60}),
        *[
            row | {"error_number": 1}
            for row in run(
                "b", at(60), at(90), {"TimeLimit": 60, "TieredThresholds": 1}
            )
        ],
        slow_update,
        slow_update,
        update("b", at(61), 1_000_000, QSTotalCpuMs=100),
        update("b", at(62), 800_000, QSTotalCpuMs=900) | {"error_number": 1222},
        update(None, at(63), 5)
        | {"statistics_name": None, "error_number": None, "extended_info": None},
        update("b", at(64), None, name="Db.dbo.T.open"),
    ]
    log = RawLog(frame(spark, "command_log", rows))
    servers_df = frame(spark, "fleet_servers", [server()])
    with plans_written(spark) as plans:
        envelope.publish_diagnostic(log, servers_df, tmp_path, NOW)
    envelope_rows = values(
        envelope.read_envelope(spark, tmp_path), "set_name", "row_num", "row_data"
    )

    def select_fields(set_name, *fields):
        return [
            tuple(json.loads(text)[field] for field in fields)
            for name, _, text in envelope_rows
            if name == set_name
        ]

    assert select_fields("RunDetail", "run_label", "updates", "failed_updates") == [
        ("b", 3, 1),
        ("a", 2, 0),
    ]
    assert select_fields(
        "TopTables", "total_ms", "updates", "statistics", "max_ms"
    ) == [(3_200_005, 5, 1, 1_000_000)]
    assert select_fields(
        "LongRunning", "statistics_name", "updates", "avg_duration_sec"
    ) == [("s", 4, 800.0)]
    assert ("LONG_RUNNING_STATS", 1) in select_fields(
        "Recommendations", "category", "hits"
    )
    assert select_fields("FailingStats", "fail_count", "last_error_number") == [
        (1, 1222)
    ]
    assert select_fields(
        "ParamHistory", "run_label", "parameter", "tiered_thresholds"
    ) == [("b", "TieredThresholds", 1)]
    assert select_fields("QSCorrelation", "first_cpu_ms", "last_cpu_ms") == [(200, 100)]

    scans = find_scratch_scans(plans, "log")
    assert scans and all(
        "command_type" in partition_filters for partition_filters, _ in scans
    )
    assert {
        "failed" in partition_filters
        for partition_filters, columns in scans
        if "error_number" in columns
    } == {True}
    assert {
        "scored" in partition_filters
        for partition_filters, columns in scans
        if "cpu_ms" in columns
    } == {True}
    assert (
        sum(
            "statistics_name" in columns and "duration_ms" in columns
            for _, columns in scans
        )
        == 1
    )


def test_killed_run_outside_lookback_window_is_ignored(spark, tmp_path):
    append_table_file(
        tmp_path,
        "command_log",
        [start("killed", at(days_ago=20)), *run("a", at(0), at(1))],
    )
    for days_back, expected_reliability in ((None, 50.0), (20, 50.0), (19, 100.0)):
        dashboard_df = queries.executive_dashboard(
            spark, str(tmp_path), days_back=days_back
        )
        assert (
            collect_by_key(dashboard_df, "category", "measure")["RELIABILITY"]
            == expected_reliability
        )
    assert (
        queries.diagnostic_findings(spark, str(tmp_path), days_back=19)
        .filter("severity = 'CRITICAL'")
        .count()
        == 0
    )


def test_completed_parallel_worker_is_not_penalized_and_ag_secondary_run_is_not_graded(
    spark, tmp_path
):
    worker_summary = {
        "StopReason": "PARALLEL_COMPLETE",
        "StatsFound": 10,
        "StatsProcessed": 3,
        "StatsRemaining": 0,
    }
    rows = [
        *run("z", at(0), at(1), StatsFound=10, StatsProcessed=10),
        *run("worker", at(0), at(1), {"StatsInParallel": "Y"}, **worker_summary),
        *run("secondary", at(5), at(6), StopReason="AG_SECONDARY", StatsFound=0),
    ]
    append_table_file(tmp_path, "command_log", rows)
    trend_df = queries.run_score_trend(spark, str(tmp_path))
    assert collect_by_key(trend_df, "run_label", "completion_pct", "score_change") == {
        "z": (100.0, None),
        "worker": (30.0, 0),
    }
