import csv
import json
from collections import Counter
from pathlib import Path

from maintlens.fleet import answers, issues, json_report, queries, scoreboard, status
from maintlens.sources.store import Publication
from tests.builders import at, sweep_call, frame, result_table, run, server, start
from tests.support import collect_by_key, values

DASHBOARD_COLUMNS = "Category,Grade,Score,Headline"
FINDINGS_COLUMNS = "Severity,Category,Finding,Evidence,Recommendation"
RUN_DETAIL_COLUMNS = "RunLabel,StopReason,IsKilled,Version,TimeLimit"


def make_calls_df(spark, rows):
    return frame(spark, "sweep_calls", rows)


def answered(spark, rows):
    return answers.get_responses(make_calls_df(spark, rows))


def make_run_detail_table(version, time_limit):
    return result_table(
        RUN_DETAIL_COLUMNS,
        ["r", "COMPLETED", "False", version, time_limit],
        ["older", "", "", "1.0", "1"],
    )


def test_status_normalizes_server_names_and_isolates_failed_sweeps(
    spark, tmp_path, caplog
):
    rows = [
        sweep_call(" A\t"),
        sweep_call("a", error="timed out"),
        sweep_call(" "),
        sweep_call("b", sweep_id=2, error="first"),
        sweep_call("B", sweep_id=2, error="last"),
        sweep_call(None, sweep_id=3),
    ]
    status_df = status.publish_status(make_calls_df(spark, rows), tmp_path)
    assert collect_by_key(
        status_df,
        "server",
        "calls",
        "spellings",
        "status",
        "last_error",
        "blank_entries",
    ) == {
        "a": (2, 2, "Complete", None, 1),
        "b": (2, 2, "Failed", "last", 0),
    }
    assert values(Publication(spark, tmp_path).read(status.FAILURES), "server") == ["b"]
    assert values(
        Publication(spark, tmp_path).read(status.FAILED_SWEEPS), "sweep_id"
    ) == [2, 3]
    assert "No server answered in 2 sweep(s)" in caplog.text


def test_routing_uses_first_matching_signature_and_last_table_per_set(spark):
    tables = [
        result_table("avgdurationsec,FAILCOUNT", ["1", "2"]),
        result_table("AvgDurationSec"),
        result_table("FailCount"),
        result_table("Grade,Score"),
        {"column_names": None, "cells": None},
        None,
    ]
    routing_df = answers.get_table_routing(
        make_calls_df(
            spark,
            [sweep_call("a", result_table("TotalRuns")), sweep_call("A", *tables)],
        )
    )
    assert list(
        collect_by_key(
            routing_df, "table_num", "set_name", "row_count", "status"
        ).values()
    ) == [
        ("FailingStats", 1, "REPLACED"),
        ("LongRunning", 0, "USED"),
        ("FailingStats", 0, "USED"),
        *[(None, 0, "UNMATCHED")] * 3,
    ]


def test_cross_server_findings_compare_latest_runs_only(spark):
    rows = [
        sweep_call("b", make_run_detail_table("3.9-RC", "900")),
        sweep_call("a", make_run_detail_table("3.9-rc", "18000")),
        sweep_call("c", make_run_detail_table("", "soon")),
    ]
    assert values(
        issues.cross_server_findings(answered(spark, rows)), "finding", "evidence"
    ) == [
        ("TimeLimit varies across servers (900, 18000 seconds)", "a: 18000s, b: 900s")
    ]


def test_grouped_findings_deduplicate_and_truncate_evidence(spark):
    def make_findings_table(index):
        return result_table(
            FINDINGS_COLUMNS,
            ["warning", "X", "f", f"Seen {index}"],
            ["Info", "Y", "g", "Same"],
            ["odd", "Z", "h"],
        )

    grouped_df = issues.grouped_findings(
        answered(
            spark,
            [
                sweep_call(f"s{index:02d}", make_findings_table(index))
                for index in range(25)
            ],
        )
    )
    assert collect_by_key(
        grouped_df,
        "severity",
        "finding_count",
        "distinct_evidence",
        "evidence",
        "more_evidence",
    ) == {
        "WARNING": (
            25,
            25,
            "\n".join(f"s{index:02d}: seen {index}" for index in range(20)),
            5,
        ),
        "INFO": (25, 1, "same", 0),
    }


def test_scoreboard_ranks_unscored_servers_last(spark):
    rows = [
        sweep_call("silent"),
        sweep_call(
            "garbled",
            result_table(DASHBOARD_COLUMNS, ["OVERALL", "?", "7.5"]),
            result_table(FINDINGS_COLUMNS, ["critical"]),
        ),
        sweep_call(
            "no overall", result_table(DASHBOARD_COLUMNS, ["SPEED", "B", "80", "ok"])
        ),
        sweep_call(
            "worst",
            result_table(DASHBOARD_COLUMNS, None, ["overall", "F", "12", "bad"]),
        ),
    ]
    assert collect_by_key(
        scoreboard.scoreboard(answered(spark, rows)),
        "position",
        "server",
        "score",
        "grade",
        "critical",
    ) == {
        1: ("worst", 12, "F", 0),
        2: ("no overall", 80, "B", 0),
        3: ("garbled", None, "?", 1),
        4: ("silent", None, "", 0),
    }


def test_regrading_normalizes_weights_and_uses_last_valid_entry(spark):
    dashboard_rows = [
        [category, "C", score]
        for category, score in [
            ("COMPLETION", "100"),
            ("Reliability", "50"),
            ("WORKLOAD FOCUS", "0"),
        ]
    ]
    profiles = [
        server("one", grade_weights="COMPLETION=50"),
        server(
            "two",
            grade_weights="speed=1, completion = 50,SPEED=50,SPEED=fast",
            grade_overrides="SPEED=A,speed=z",
        ),
        server(
            "none",
            grade_weights="COMPLETION=0,SPEED=0",
            grade_overrides="RELIABILITY=IGNORE,WORKLOAD=ignore",
        ),
    ]
    rows = [
        sweep_call(name, result_table(DASHBOARD_COLUMNS, *dashboard_rows))
        for name in ("one", "two", "none", "unregistered")
    ]
    regraded_rows = scoreboard.regraded_dashboards(
        answered(spark, rows), frame(spark, "fleet_servers", profiles)
    ).collect()

    def get_column(server_name, column):
        return [row[column] for row in regraded_rows if row["server"] == server_name]

    assert get_column("one", "weight_pct") == [42, 21, 17, 21]
    assert get_column("one", "overall_score") == [63] * 4
    assert get_column("two", "weight_pct") == [33, 17, 33, 17]
    assert get_column("two", "grade") == ["C", "C", "A", "C"]
    assert (
        get_column("none", "overall_score")
        == get_column("none", "weight_pct")
        == [None] * 4
    )
    assert get_column("unregistered", "grade") == []


def read_json_document(spark, output_dir, sweep_id=1):
    partition_dir = Path(
        Publication(spark, output_dir).current(),
        json_report.REPORTS,
        f"sweep_id={sweep_id}",
    )
    return json.loads(
        "".join(
            path.read_text(encoding="utf-8")
            for path in sorted(partition_dir.glob("part-*"))
        )
    )


def test_json_report_preserves_nulls_and_excludes_obfuscation_map(spark, tmp_path):
    rows = [
        sweep_call(
            "b",
            result_table(FINDINGS_COLUMNS, ["Critical", "X", None]),
            make_run_detail_table("1", "5"),
        ),
        sweep_call(
            "a",
            make_run_detail_table("2", "5"),
            result_table("OriginalName,ObfuscatedName", ["secret", "token"]),
        ),
        sweep_call("empty"),
        sweep_call("down", error="no route"),
        sweep_call("down", sweep_id=2, error="no route"),
    ]
    summary = json_report.publish_json(make_calls_df(spark, rows), tmp_path).collect()
    assert [tuple(row) for row in summary] == [(1, 4, 3, 1, 1, 1, 0, 2, 1, 3, 5, 3)]

    document = read_json_document(spark, tmp_path)
    assert [entry["Server"] for entry in document["Recommendations"]] == [
        "b",
        "CROSS-SERVER",
    ]
    assert {
        name: list(result_sets)
        for name, result_sets in document["ServerDetails"].items()
    } == {
        "a": ["RunDetail"],
        "b": ["Recommendations", "RunDetail"],
        "empty": [],
    }
    assert document["ServerDetails"]["b"]["Recommendations"][0]["Finding"] is None


def test_large_sweep_writes_one_json_document_across_multiple_part_files(
    spark, tmp_path, as_on_a_cluster
):
    # Synthetic server names and cell values that would terminate a line or JSON value if left unescaped.
    findings = result_table(
        FINDINGS_COLUMNS, ["CRITICAL", "X", '"]}\r\n'], ["INFO", "Y", "{["]
    )
    rows = [
        sweep_call(f'"s{index}\\', *[findings][: index % 2]) for index in range(2001)
    ]
    (summary,) = json_report.publish_json(
        make_calls_df(spark, rows), tmp_path
    ).collect()
    document = read_json_document(spark, tmp_path)
    assert len(list(tmp_path.rglob("part-*.txt"))) > 1
    assert document["Summary"] == {"Critical": 1000, "Warning": 0, "Info": 1000}
    assert Counter(entry["Severity"] for entry in document["Recommendations"]) == {
        "CRITICAL": 1000,
        "INFO": 1000,
    }
    assert (
        len(document["ServerDetails"]),
        summary.recommendations,
        summary.detail_rows,
    ) == (2001, 2000, 2000)
