from datetime import timedelta

import pytest

from maintlens.diagnostics import queries as diagnostics
from maintlens.log import ingest, orphans, queries
from maintlens.log.remainders import parse_remainders, queued_statistics
from maintlens.log.runs import assemble_runs, denied_runs, run_history
from maintlens.log.updates import parse_updates, update_facts
from maintlens.sources.store import AppendTable, Publication
from maintlens.sources.tables import SchemaError, declared_schema
from tests.builders import (
    NOW,
    at,
    append_table_file,
    document,
    end,
    frame,
    log_row,
    run,
    start,
    update,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    physical_plan,
    plans_written,
    find_scratch_scans,
    values,
)

# Synthetic XML document that simulates a partial write.
TRUNCATED_XML = "<Parameters><RunLabel>a</RunLabel><Vers"


def make_log_df(spark, rows):
    return frame(spark, "command_log", rows)


def test_assemble_runs_uses_first_logged_start_and_prefers_non_killed_end(spark):
    rows = [
        start("a", at(5), TimeLimit=60),
        start("a", at(0), TimeLimit=99, Preset="NIGHTLY"),
        end("a", at(6), StatsProcessed=7),
        end("a", at(7), StopReason=None),
        end("a", at(900), StopReason="KILLED", StatsProcessed=0),
        start("a", at(0)) | {"server": "s2"},
        end("no start", at(1)),
        start(None, at(1)),
    ]
    actual = collect_by_key(
        assemble_runs(make_log_df(spark, rows)),
        "server",
        "time_limit",
        "preset",
        "duration_ms",
        "stats_processed",
        "is_killed",
    )
    assert actual == {
        "s1": (60, None, 120_000, None, False),
        "s2": (None, None, None, None, True),
    }


def test_run_history_keeps_all_start_end_pairs_and_unmatched_starts(spark):
    rows = [
        *run("a", at(0), at(1)),
        end("a", at(2), StopReason="KILLED"),
        log_row("RUN_START", at(3), TRUNCATED_XML),
        end(None, at(4)),
    ]
    assert values(
        run_history(make_log_df(spark, rows)), "run_label", "status", "stop_reason"
    ) == [
        ("a", "Completed", "COMPLETED"),
        ("a", "Completed", "KILLED"),
        (None, "KILLED", None),
    ]


def test_denial_is_attributed_only_to_latest_run(spark):
    denials = [
        log_row("RUN_DENIED", at(minute), document("Denied", DeniedSessionId=minute))
        for minute in (-1, 0, 20, 21, 500)
    ]
    log_df = make_log_df(
        spark,
        [
            *run("long", at(0), at(99)),
            *run("short", at(10), at(20)),
            start("open", at(200)),
            *denials,
        ],
    )
    actual = collect_by_key(
        denied_runs(log_df, assemble_runs(log_df)), "denied_session", "blocking_run"
    )
    assert actual == {-1: None, 0: "long", 20: "short", 21: None, 500: "open"}


def test_update_facts_derive_status_quartile_and_mop_up_flag(spark):
    rows = [
        start("new", at(0), Version="3.8.5"),
        start("old", at(0), Version="3.8.4"),
        update("new", at(1), ProcessingPosition=2, FromMopUp=0, QualifyReason="MOP_UP"),
        update("new", at(2), ms=None, ProcessingPosition=3, QualifyReason="MOP_UP"),
        update("new", at(3), ms=None, ProcessingPosition=8, FromMopUp=1)
        | {"error_number": 1222},
        update("new", at(4), ProcessingPosition=99)
        | {"error_message": "TOCTOU_SKIP: dropped"},
        update("old", at(5), ProcessingPosition=0, FromMopUp=1),
        update("unknown", at(6), ProcessingPosition=1)
        | {"error_number": None, "error_message": "not SKIPPED:"},
    ]
    log_df = make_log_df(spark, rows)
    facts_df = update_facts(assemble_runs(log_df), parse_updates(log_df))
    assert collect_by_key(facts_df, "position", "status", "quartile", "is_mop_up") == {
        2: ("SUCCEEDED", 1, False),
        3: ("OPEN", 2, True),
        8: ("FAILED", 4, True),
        0: ("SUCCEEDED", None, False),
        1: ("SUCCEEDED", None, False),
    }


def test_incomplete_queue_entries_are_dropped_but_count_toward_depth(spark):
    entry_template = '<Stat db="D" schema="s" object="{}" name=" n"/>'
    queue_xml = (
        '<Stat db="D"/>'
        + entry_template.format("T")
        + entry_template.format("t")
        + entry_template.format("R&amp;D")
    )
    rows = [
        log_row(
            "RUN_REMAINING",
            at(1),
            f"<Remaining><RunLabel>a</RunLabel>{entry_template.format('superseded')}</Remaining>",
        ),
        log_row(
            "RUN_REMAINING",
            at(0),
            f"<Remaining><RunLabel>a</RunLabel><Truncated>1</Truncated>{queue_xml}</Remaining>",
        ),
    ]
    queued_df = queued_statistics(parse_remainders(make_log_df(spark, rows)))
    assert values(
        queued_df, "object_name", "statistics_name", "depth", "truncated"
    ) == [
        ("r&d", " n", 4, True),
        ("t", " n", 2, True),
    ]


def test_ingest_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    invalid_rows = [
        log_row("RUN_START", at(0), TRUNCATED_XML),
        log_row("RUN_END", at(0), document("Wrong", RunLabel="a")),
    ]
    rows = [
        *invalid_rows,
        *run("a", at(0), at(1), StatsFound="n/a"),
        start("a", at(0)),
        update("a", at(0), RowCount=5),
        update("a", at(0)) | {"extended_info": None},
        update("a", at(0)) | {"extended_info": document("Wrong", RowCount=6)},
        update("a", at(0))
        | {"error_message": "SKIPPED: excluded", "extended_info": TRUNCATED_XML},
        update("a", NOW),
        log_row("ALTER_INDEX", at(days_ago=99), TRUNCATED_XML),
    ]
    for _ in range(2):
        report_df = ingest.load_log(make_log_df(spark, rows), tmp_path, NOW)
    assert values(report_df, "command_type", "disposition", "row_count") == [
        ("ALTER_INDEX", "FOREIGN", 1),
        ("RUN_END", "LOADED", 1),
        ("RUN_END", "NO_LABEL", 1),
        ("RUN_START", "BAD_XML", 1),
        ("RUN_START", "LOADED", 2),
        ("UPDATE_STATISTICS", "LOADED", 3),
        ("UPDATE_STATISTICS", "OUTSIDE_WINDOW", 1),
        ("UPDATE_STATISTICS", "SKIP_MARKER", 1),
    ]
    publication = Publication(spark, tmp_path)
    assert values(publication.read("updates"), "row_count") == [5, None, None]
    assert values(publication.read("run_ends"), "stats_found") == [None]
    assert values(publication.read(ingest.QUARANTINE), "log_id", "extended_info") == [
        (row["log_id"], row["extended_info"]) for row in invalid_rows
    ]


def test_reports_match_between_typed_tables_and_raw_log(spark, sample_dir, tmp_path):
    queries.command_log_ingest(spark, sample_dir, str(tmp_path), days_back=365)
    for report in (
        diagnostics.run_detail,
        diagnostics.parameter_change_history,
        diagnostics.perpetually_skipped,
    ):
        assert_same_rows(
            report(spark, f"loaded:{tmp_path}"), report(spark, sample_dir).toArrow()
        )
    assert "from_xml" not in physical_plan(
        diagnostics.run_overhead(spark, f"loaded:{tmp_path}")
    )


def test_ingest_handles_edge_case_rows_and_scans_one_partition_per_table(
    spark, tmp_path
):
    rows = [
        *[update("a", at(0)) | {"server": None}] * 2,
        *[start(None, at(0))] * 2,
        update("a", at(0)) | {"start_time": None},
        *[log_row(command_type, at(0), None) for command_type in ("", "updates", None)],
    ]
    with plans_written(spark) as plans:
        report_df = ingest.load_log(make_log_df(spark, rows), tmp_path, NOW)
    assert values(report_df, "server", "command_type", "disposition", "row_count") == [
        ("s1", "", "FOREIGN", 1),
        ("s1", "RUN_START", "NO_LABEL", 2),
        ("s1", "UPDATE_STATISTICS", "OUTSIDE_WINDOW", 1),
        ("s1", "updates", "FOREIGN", 1),
        ("s1", None, "FOREIGN", 1),
        (None, "UPDATE_STATISTICS", "LOADED", 2),
    ]
    tables = [*ingest.TYPED_TABLES, ingest.QUARANTINE]
    assert not any(
        "destination" in Publication(spark, tmp_path).read(name).columns
        for name in tables
    )

    partitions = [
        filters.rpartition(" = ")[2].rstrip(")")
        for filters, _ in find_scratch_scans(plans, "classified-log")
    ]
    assert sorted(partitions) == sorted([*tables, "passed_over"])


def test_ingest_raises_on_schema_mismatch(spark, tmp_path):
    make_log_df(spark, [start("a", at(0))]).drop("end_time").write.parquet(
        f"{tmp_path}/command_log.parquet"
    )
    with pytest.raises(SchemaError, match="end_time is missing"):
        queries.command_log_ingest(spark, str(tmp_path))


def test_cleanup_closes_orphaned_runs_once(spark, tmp_path):
    rows = [
        start("r&d <1>", at(0)),
        start("exactly a day old", at(days_ago=1)),
        start("before the window", at(days_ago=31)),
        *run("finished", at(0), at(1), StopReason=None),
    ]
    log_table = AppendTable(spark, tmp_path, declared_schema("command_log"))
    log_table.append(make_log_df(spark, rows))

    closed_df = orphans.close_orphans(log_table, NOW)
    assert values(
        closed_df, "run_label", "stop_reason", "closed_at", "start_log_id"
    ) == [("r&d <1>", "KILLED", NOW, rows[0]["log_id"])]
    assert orphans.close_orphans(log_table, NOW).count() == 0
    assert values(
        orphans.close_orphans(log_table, NOW + timedelta(hours=1)), "run_label"
    ) == ["exactly a day old"]
    assert len(set(values(log_table.read(), "log_id"))) == len(rows) + 2


def test_ingest_classifies_xml_edge_cases_in_one_scan_and_partitions_by_day(
    spark, tmp_path
):
    attrs = 'db="d" schema="s" object="o" name="{}"'
    queue_xml = f'<stat {attrs.format("x")}/><Stat {attrs.format("a")} NAME="y"/><Stat DB="d" {attrs[7:].format("z")}/>'
    xml_prolog = (
        '<?xml version="1.0"?><!DOCTYPE Summary [<!ELEMENT Summary ANY><!-- ] -->]>'
    )
    rows = [
        log_row(
            "RUN_REMAINING", at(0), "<Remaining><runlabel>a</runlabel></Remaining>"
        ),
        log_row(
            "RUN_REMAINING",
            at(0),
            f"<Remaining><RunLabel><![CDATA[<stat>]]></RunLabel>{queue_xml}</Remaining>",
        ),
        log_row("RUN_END", at(0), xml_prolog + document("Summary", RunLabel="a")),
        log_row(
            "RUN_END",
            at(days_ago=5),
            "<!DOCTYPE Summary>" + document("Summary", RunLabel="b"),
        ),
    ]
    append_table_file(tmp_path, "command_log", rows)
    with plans_written(spark) as plans:
        report_df = queries.command_log_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert "".join(plans).count("command_log.parquet") == 1
    assert values(report_df, "command_type", "disposition", "row_count") == [
        ("RUN_END", "LOADED", 2),
        ("RUN_REMAINING", "LOADED", 1),
        ("RUN_REMAINING", "NO_LABEL", 1),
    ]
    assert sorted(path.name for path in tmp_path.glob("out/*/run_ends/day=*")) == [
        "day=2025-03-27",
        "day=2025-03-29",
    ]
    queued_df = queries.remaining_queue(spark, str(tmp_path))
    assert values(queued_df, "run_label", "statistics_name", "depth") == [
        ("<stat>", "a", 1)
    ]


def test_packed_and_unpacked_markers_produce_identical_runs(spark):
    rows = [
        *run("a", at(0), at(5), {"TimeLimit": 60}, StatsFound=3),
        start("a", at(1), Preset="NIGHTLY"),
        end("a", at(9), StopReason="KILLED", StatsFailed=1),
        start("open", at(2)),
        end("orphan", at(3)),
    ]
    packed_df, unpacked_df = (
        assemble_runs(make_log_df(spark, rows), packed).orderBy("run_label")
        for packed in (True, False)
    )
    assert (
        packed_df.dtypes == unpacked_df.dtypes
        and packed_df.collect() == unpacked_df.collect()
    )
    assert collect_by_key(
        packed_df, "run_label", "time_limit", "preset", "stats_found", "stats_failed"
    ) == {
        "a": (60, None, 3, None),
        "open": (None, None, None, None),
    }
