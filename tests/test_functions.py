from datetime import datetime, timedelta

from pyspark.sql import functions as F

from maintlens.functions.basics import percent, int_divide, rounded_ratio
from maintlens.functions.text import (
    entries,
    fits,
    normalize_keyword,
    format_template,
    upper_preserving_length,
)
from maintlens.functions.timing import (
    MAX_DURATION_MS,
    duration_ms,
    in_lookback_window,
    parse_iso_time,
)
from maintlens.functions.versions import version_at_least, version_key
from tests.builders import NOW, frame
from tests.support import settings


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in frame(spark, schema, rows).select(expression).collect()]


def test_division_returns_null_for_zero_divisor_and_rounds_half_up(spark):
    rows = [(1, 0), (1, 8), (5, 2), (-7, 2)]
    assert evaluate(spark, "a bigint, b bigint", rows, percent("a", "b")) == [
        None,
        12.5,
        250.0,
        -350.0,
    ]
    assert evaluate(
        spark, "a bigint, b bigint", rows[:3], rounded_ratio(F.col("a"), F.col("b"))
    ) == [None, 0, 3]
    assert evaluate(spark, "a bigint, b bigint", rows, int_divide("a", 2)) == [
        0,
        0,
        2,
        -3,
    ]


def test_list_and_keyword_parsing_trims_whitespace_and_ignores_blanks(spark):
    rows = [(" a ,\tb c\n,, ",), (" \r\n",), (None,)]
    assert evaluate(spark, "t string", rows, entries("t")) == [["a", "b c"], [], []]
    assert evaluate(
        spark, "t string", [("\tnightly ",), *rows[1:]], normalize_keyword("t")
    ) == ["NIGHTLY", None, None]


def test_only_percent_and_underscore_are_wildcards(spark):
    rows = [
        ("xwa_sys_1", "_wa_sys%"),
        ("a\\b", "a\\b"),
        ("a\\", "%\\"),
        ("a\nb", "a%b"),
        ("ab", "a."),
        ("a", "[a]"),
    ]
    assert evaluate(spark, "t string, p string", rows, fits("t", "p")) == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]


def test_uppercase_preserves_string_length(spark):
    assert evaluate(
        spark, "t string", [("größe-süd",), (None,)], upper_preserving_length("t")
    ) == ["GRÖßE-SÜD", None]


def test_format_template_rounds_numbers_and_renders_nulls_as_placeholders(spark):
    actual = evaluate(
        spark,
        "a double, b int",
        [(1.26, None), (None, 2)],
        format_template("{a:1}% of {b}"),
    )
    assert actual == ["1.3% of ?", "?% of 2"]


def test_duration_is_null_when_out_of_range_or_end_time_is_missing(spark):
    max_duration = timedelta(milliseconds=MAX_DURATION_MS)
    durations = [
        timedelta(0),
        timedelta(microseconds=1999),
        timedelta(microseconds=-1),
        max_duration,
        timedelta(days=25),
    ]
    rows = [*[(NOW, NOW + duration) for duration in durations], (NOW, None)]
    actual = evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", rows, duration_ms("a", "b")
    )
    assert actual == [0, 1, None, MAX_DURATION_MS, None, None]


def test_duration_ignores_daylight_saving_in_session_time_zone(spark):
    rows = [(datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 2, 30))]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(
            spark, "a timestamp_ntz, b timestamp_ntz", rows, duration_ms("a", "b")
        ) == [3_600_000]


def test_lookback_window_includes_start_and_excludes_end(spark):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    rows = [(NOW - week - microsecond,), (NOW - week,), (NOW - microsecond,), (NOW,)]
    assert evaluate(
        spark, "t timestamp_ntz", rows, in_lookback_window("t", week, NOW)
    ) == [False, True, True, False]


def test_only_full_iso_timestamps_are_parsed(spark):
    rows = [
        ("2025-03-01T10:00:00.250Z",),
        ("2025",),
        ("2025-13-01T10:00:00",),
        ("soon",),
    ]
    assert (
        evaluate(spark, "t string", rows, parse_iso_time("t"))
        == [datetime(2025, 3, 1, 10, 0, 0, 250_000)] + [None] * 3
    )


def test_versions_compare_numerically(spark):
    rows = [
        ("3.10.0",),
        ("3.8.5",),
        ("3.08.5.0",),
        ("3.8.4.9999",),
        ("3.8",),
        ("v4",),
        ("4..1",),
        (None,),
    ]
    assert (
        evaluate(spark, "v string", rows, version_at_least("v", "3.8.5"))
        == [True] * 3 + [False] * 5
    )
    pairs = [("3.10", "3.10.0.0"), ("3.10", "3.1"), ("0", "beta"), ("beta", None)]
    are_equal = version_key("a") == version_key("b")
    assert evaluate(spark, "a string, b string", pairs, are_equal) == [
        True,
        False,
        False,
        True,
    ]
