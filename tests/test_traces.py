import random

from maintlens.sources.store import AppendTable
from maintlens.sources.tables import declared_schema
from maintlens.traces import buffers, capture, spills, statements
from tests.builders import NOW, at, event, frame, server, update
from tests.support import collect_by_key, values

WAIT_TYPE_CODES = [
    (7, 16, "wait_types", "LCK_M_X"),
    (7, 15, "wait_types", "SLEEP"),
    (10, 16, "wait_types", "CXPACKET"),
]


def event_xml(name, **data):
    children = "".join(
        f'<data name="{key}"><value>{value}</value></data>'
        for key, value in data.items()
    )
    return (
        f'<event name="{name}" timestamp="2025-03-22T10:00:00.123Z">{children}</event>'
    )


def buffer_poll_row(buffer_id, *events):
    return (
        buffer_id,
        "s1",
        at(buffer_id),
        f"<RingBufferTarget>{''.join(events)}</RingBufferTarget>",
    )


def test_capture_filter_boundary_values(spark):
    included_events = [
        event(1, "sp_statement_completed", at(0), sql_text="exec RUN-STATS-UPKEEP"),
        event(2, "sql_statement_completed", at(0), duration_us=10_000_001),
        event(3, "error_reported", at(0), error_number=1222),
        event(4, "wait_completed", at(0), duration_us=1_000_001, wait_key=7),
        event(5, "attention", at(0), sql_text=None, server="unregistered"),
        event(6, "sort_warning", at(0), sql_text=" " * 500 + "update statistics t"),
    ]
    excluded_events = [
        event(7, "sql_statement_completed", at(0), duration_us=10_000_000),
        event(8, "error_reported", at(0), severity=10),
        event(9, "wait_completed", at(0), duration_us=1_000_000, wait_key=7),
        event(
            10,
            "wait_completed",
            at(0),
            duration_us=9_000_000,
            wait_key=7,
            server="older",
        ),
        event(11, "login", at(0)),
    ]
    servers_df = frame(
        spark, "fleet_servers", [server(), server("older", engine_version=15)]
    )
    captured_df = capture.filter_captured_events(
        frame(spark, "engine_events", included_events + excluded_events),
        servers_df,
        frame(spark, "wait_type_map", WAIT_TYPE_CODES),
    )
    assert values(captured_df, "event_id") == [1, 2, 3, 4, 5, 6]


def test_engine_version_without_monitored_waits_gets_sentinel_key(spark):
    servers_df = frame(
        spark, "fleet_servers", [server(), server("older", engine_version=15)]
    )
    result_df = capture.missing_wait_types(
        servers_df, frame(spark, "wait_type_map", WAIT_TYPE_CODES)
    )
    assert collect_by_key(result_df, "server", "wait_keys", "missing_count") == {
        "s1": ("7, 10", 6),
        "older": ("-1", 8),
    }


def test_incremental_load_counts_overlapping_polls_once(spark, tmp_path):
    base_event = event_xml("w", duration=1500)
    near_duplicate = event_xml("w", duration=1501)
    invalid_duration_event = event_xml("x", duration="n/a")
    # Synthetic test case: a poll whose XML is truncated after a complete event.
    truncated_poll = (3, "s1", at(3), buffer_poll_row(3, event_xml("lost"))[3][:-5])
    polls = [
        buffer_poll_row(2, base_event, base_event, near_duplicate),
        truncated_poll,
        (4, "s1", at(4), None),
        buffer_poll_row(5),
    ]

    buffers.load_polls(frame(spark, "trace_buffers", polls), tmp_path)
    for _ in range(2):
        events_df = buffers.load_polls(
            frame(
                spark,
                "trace_buffers",
                [*polls, buffer_poll_row(1, base_event, invalid_duration_event)],
            ),
            tmp_path,
        )
    assert values(
        events_df, "event_name", "duration_ms", "polls", "first_polled_at"
    ) == [
        ("w", 1, 1, at(2)),
        ("w", 1, 2, at(1)),
        ("x", None, 1, at(1)),
    ]
    quarantine = AppendTable(
        spark, tmp_path / buffers.QUARANTINE, declared_schema("trace_buffers")
    )
    assert values(quarantine.read(), "buffer_id") == [3]


def test_correlation_matches_brute_force_for_frequently_repeated_statement(
    spark, as_on_a_cluster
):
    rng = random.Random(8)

    def generate_events(name, event_ids):
        return [
            event(
                event_id,
                name,
                at(rng.randrange(200)),
                session_id=rng.choice([51] * 8 + [52, None]),
            )
            for event_id in event_ids
        ]

    starts = generate_events("sp_statement_starting", range(40))
    ends = generate_events("sp_statement_completed", range(40, 800))
    expected = []
    for start_event in starts:
        candidates = sorted(
            (end_event["event_time"], end_event["event_id"])
            for end_event in ends
            if start_event["session_id"]
            and end_event["session_id"] == start_event["session_id"]
            and end_event["event_time"] >= start_event["event_time"]
        )
        expected += sorted(
            (start_event["event_id"], candidate[1], candidate == candidates[0])
            for candidate in candidates
        ) or [(start_event["event_id"], None, False)]
    result_df = statements.correlate_statements(
        statements.statement_events(
            frame(spark, "engine_events", starts + ends + ends[:50])
        )
    )
    assert values(result_df, "start_event_id", "end_event_id", "is_nearest") == expected


def test_spill_matches_all_running_commands_in_server_local_time(spark):
    log = [
        update("a", at(59), ms=60_000, name="DB.dbo.T.ends then"),
        update("a", at(60), name="Db.dbo.T.starts then"),
        update("a", at(0, days_ago=30), ms=None, name="Db.dbo.T.never closed"),
        update("a", at(0), name="Db.dbo.T.at the UTC time"),
        update("a", at(60), name="Other.dbo.T.elsewhere"),
        update("a", at(61), ms=-120_000, name="Db.dbo.T.closed before it began"),
    ]
    events = [event(1, "sort_warning", at(0))] * 2 + [
        event(2, "sort_warning", at(0), database_name=None)
    ]
    servers_df = frame(spark, "fleet_servers", [server(utc_offset_minutes=60)])
    result_df = spills.attribute_spills(
        frame(spark, "engine_events", events),
        frame(spark, "command_log", log),
        servers_df,
        NOW,
    )
    assert values(result_df, "statistics_name") == [
        "ends then",
        "never closed",
        "starts then",
    ]


def test_event_tag_is_case_sensitive(spark):
    polls = [
        buffer_poll_row(
            1, event_xml("real"), event_xml("shouted").replace("event", "EVENT")
        )
    ]
    assert values(
        buffers.buffered_events(frame(spark, "trace_buffers", polls)), "event_name"
    ) == ["real"]
