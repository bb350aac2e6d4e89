"""Streaming results must match batch results regardless of arrival order, restarts or crashes."""

import random
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from maintlens import plain_sql
from maintlens.sources.store import KeyedTable
from maintlens.sources.tables import read_stream
from maintlens.streaming import queries
from maintlens.streaming.events import StatementPairing
from maintlens.streaming.log_merge import LogMerge
from maintlens.streaming.runs import RunStatus
from tests.builders import (
    NOW,
    at,
    append_table_file,
    end,
    event,
    frame,
    run,
    server,
    start,
    update,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    plans_written,
    run_sql,
    values,
)

STREAMED_TABLES = {
    "command_log_merge": "log_changes",
    "stream_run_status": "command_log",
    "stream_health_history": "command_log",
    "trace_capture_stream": "engine_events",
    "stream_wait_windows": "engine_events",
    "stream_statement_pairing": "engine_events",
}


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_matches_batch_with_out_of_order_rows_duplicates_and_restarts(
    spark, sample_dir, tmp_path, name, table
):
    for static_table in {"command_log", "fleet_servers", "wait_type_map"} - {table}:
        shutil.copy(f"{sample_dir}/{static_table}.parquet", tmp_path)
    rows = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
    random.Random(9).shuffle(rows)
    third = len(rows) // 3
    for batch in (
        rows[:third],
        rows[third // 2 : 2 * third],
        rows[2 * third :] + rows[:50],
    ):
        append_table_file(tmp_path, table, batch)
        result_df = getattr(queries, name)(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(result_df, run_sql(sample_dir, plain_sql.load_statements()[name]))


@pytest.mark.parametrize("after_the_write", [False, True])
def test_rows_are_counted_exactly_once_after_mid_batch_crash(
    spark, tmp_path, monkeypatch, after_the_write
):
    query_args = (spark, str(tmp_path), f"{tmp_path}/out")
    append_table_file(
        tmp_path, "command_log", [*run("a", at(0), at(9)), update("a", at(1), ms=5)]
    )
    queries.stream_health_history(*query_args)
    append_table_file(tmp_path, "command_log", [update("a", at(2), ms=70)])

    original_upsert = KeyedTable.upsert

    def failing_upsert(*args):
        if after_the_write:
            original_upsert(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        queries.stream_health_history(*query_args)
    assert values(
        queries.stream_health_history(*query_args), "updates", "update_ms"
    ) == [(2, 75)]


def test_late_arriving_change_does_not_override_newer_update_or_delete(spark, tmp_path):
    unchanged_row, updated_row, deleted_row, inserted_row = (
        update("a", at(0), ms=None) for _ in range(4)
    )
    append_table_file(
        tmp_path, "command_log", [unchanged_row, updated_row, deleted_row]
    )
    newer_changes = [
        updated_row | {"change_id": 7, "operation": "UPDATE", "end_time": at(5)},
        {
            "change_id": 8,
            "operation": "DELETE",
            "log_id": deleted_row["log_id"],
            "server": "s1",
        },
        inserted_row | {"change_id": 9, "operation": "UPDATE", "end_time": at(6)},
    ]
    older_changes = [
        row | {"change_id": index, "operation": "INSERT"}
        for index, row in enumerate([updated_row, deleted_row, inserted_row])
    ]
    for changes in (newer_changes, older_changes):
        append_table_file(tmp_path, "log_changes", changes)
        merged_df = queries.command_log_merge(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_by_key(merged_df, "log_id", "end_time", "origin") == {
        unchanged_row["log_id"]: (None, "KEPT"),
        updated_row["log_id"]: (at(5), "REPLACED"),
        inserted_row["log_id"]: (at(6), "ADDED"),
    }


def test_start_and_end_markers_match_across_micro_batches(spark, tmp_path):
    batches = [
        [
            end("end first", at(5)),
            start("corrected", at(0)),
            start("overdue", at(0)),
            start("young", at(days_ago=1)),
        ],
        [
            start("end first", at(0)),
            end("corrected", at(9)),
            end("never started", at(1)),
        ],
        [end("corrected", at(900), StopReason="KILLED")],
    ]
    for rows in batches:
        append_table_file(tmp_path, "command_log", rows)
    job = RunStatus(spark, tmp_path / "out", NOW)
    statuses = collect_by_key(
        job.run(read_stream(spark, tmp_path, "command_log", batch_bytes=1)),
        "run_label",
        "status",
    )
    assert statuses == {
        "end first": "COMPLETED",
        "corrected": "COMPLETED",
        "overdue": "KILLED",
        "young": "RUNNING",
    }
    assert job.runs.version() == len(batches)


def test_pairs_are_updated_when_closer_completion_arrives(spark, tmp_path):
    def ingest_and_collect_pairs(*events):
        append_table_file(tmp_path, "engine_events", events)
        pairs_df = queries.stream_statement_pairing(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return collect_by_key(pairs_df, "start_event_id", "end_event_id")

    starting = "sp_statement_starting"
    completed = "sp_statement_completed"
    starts = [
        event(1, starting, at(-1)),
        event(2, starting, at(-2)),
        event(3, starting, at(-1), session_id=None),
    ]
    assert ingest_and_collect_pairs(*starts) == {1: None, 2: None, 3: None}
    ends = [event(9, completed, at(299)), event(8, completed, at(0), session_id=None)]
    assert ingest_and_collect_pairs(*ends) == {1: 9, 2: None, 3: None}
    assert ingest_and_collect_pairs(
        event(7, completed, at(5)), event(4, starting, at(6))
    ) == {1: 7, 2: 7, 3: None, 4: 9}


def test_late_arriving_wait_is_counted_in_its_event_time_window(spark, tmp_path):
    append_table_file(tmp_path, "fleet_servers", [server()])
    append_table_file(
        tmp_path,
        "wait_type_map",
        [
            {
                "map_key": 7,
                "engine_version": 16,
                "map_name": "wait_types",
                "map_value": "LCK_M_X",
            }
        ],
    )
    for event_id, event_time in enumerate(
        [at(14, days_ago=30), at(0), at(1, days_ago=30)]
    ):
        append_table_file(
            tmp_path,
            "engine_events",
            [
                event(
                    event_id,
                    "wait_completed",
                    event_time,
                    wait_key=7,
                    duration_us=1_000_600,
                )
            ],
        )
        windows_df = queries.stream_wait_windows(
            spark, str(tmp_path), f"{tmp_path}/out", window_minutes=15
        )
    assert collect_by_key(
        windows_df, "window_start", "wait_count", "total_duration_ms"
    ) == {
        at(0, days_ago=30): (2, 2001),
        at(0): (1, 1000),
    }


def test_batch_with_events_days_apart_preserves_intervening_pairs(spark, tmp_path):
    job = StatementPairing(spark, tmp_path)
    starting = "sp_statement_starting"
    first_batch = [
        event(1, starting, at(-10)),
        event(2, "sp_statement_completed", at(10)),
    ]
    for batch in (
        first_batch,
        [
            event(3, starting, at(600, days_ago=5)),
            event(4, starting, at(600, days_ago=1)),
        ],
    ):
        job.apply(job.prepare(frame(spark, "engine_events", batch)))
    assert collect_by_key(job.read(), "start_event_id", "end_event_id") == {
        1: 2,
        3: None,
        4: None,
    }


def test_micro_batch_pairing_matches_brute_force_across_day_boundaries(spark, tmp_path):
    rng = random.Random(4)
    event_names = ["sp_statement_starting", "sp_statement_completed"]
    events = [
        event(
            n,
            event_names[n % 2],
            at(rng.uniform(-400, 400), rng.choice([1, 3, 4, 9, 14])),
        )
        for n in range(36)
    ]
    job = StatementPairing(spark, tmp_path)
    for offset in range(0, len(events), 6):
        job.apply(
            job.prepare(frame(spark, "engine_events", events[offset : offset + 6]))
        )

    def find_end_event_id(start_event):
        candidates = sorted(
            (end_event["event_time"] - start_event["event_time"], end_event["event_id"])
            for end_event in events[1::2]
        )
        return next(
            (
                event_id
                for duration, event_id in candidates
                if timedelta(0) <= duration <= job.max_duration
            ),
            None,
        )

    expected = {
        start_event["event_id"]: find_end_event_id(start_event)
        for start_event in events[::2]
    }
    assert collect_by_key(job.read(), "start_event_id", "end_event_id") == expected


def test_merge_prunes_id_range_partitions_with_sparse_ids(spark, tmp_path):
    rows = [
        update("a", at(0), ms=None) | {"log_id": index * 10**12} for index in range(12)
    ]
    job = LogMerge(spark, tmp_path)
    job.start_from(frame(spark, "command_log", rows), rows_per_range=5)
    assert len(list(tmp_path.glob("command_log/*/id_range=*"))) == 3
    with plans_written(spark) as spark_plans:
        job.apply(
            frame(
                spark,
                "log_changes",
                [rows[0] | {"change_id": 1, "operation": "UPDATE", "end_time": at(5)}],
            )
        )
    assert [f"id_range={index}" in "".join(spark_plans) for index in range(3)] == [
        True,
        False,
        False,
    ]
    assert values(job.read(), "origin") == ["KEPT"] * 11 + ["REPLACED"]
