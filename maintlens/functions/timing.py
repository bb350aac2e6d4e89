"""Arithmetic on ``TIMESTAMP_NTZ`` values. Results are independent of the session time zone."""

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, to_column, int_divide

# A duration above 2^31 - 1 ms (about 24.8 days) means the end time is a cleanup marker, not a completion time.
MAX_DURATION_MS = 2_147_483_647

_ISO_DATE_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"


@cache
def instant(moment: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


@cache
def interval(length: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL {length // timedelta(microseconds=1)} MICROSECONDS")


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, returning null for invalid input."""
    text = to_column(text)
    return F.when(text.rlike(_ISO_DATE_TIME), text.try_cast("timestamp_ntz"))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole time units from ``start`` to ``end``."""
    return int_divide(to_column(end) - to_column(start), interval(unit))


def elapsed_ms(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``, without range validation."""
    return elapsed(start, end, timedelta(milliseconds=1))


def epoch_us(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01, without time zone conversion."""
    return elapsed(instant(datetime(1970, 1, 1)), timestamp, timedelta(microseconds=1))


def duration_ms(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration in ms, or null if it has no end time, is negative or exceeds ``MAX_DURATION_MS``."""
    bounded_ms = elapsed_ms(start, end).try_cast("int")
    return F.when(to_column(end) >= to_column(start), bounded_ms).cast("bigint")


def in_lookback_window(
    timestamp: ColumnOrName, length: timedelta, as_of: datetime
) -> Column:
    """Check whether a timestamp is in the half-open interval ``[as_of - length, as_of)``."""
    return (to_column(timestamp) >= instant(as_of - length)) & (
        to_column(timestamp) < instant(as_of)
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    return F.trunc(to_column(timestamp).cast("date"), "week")
