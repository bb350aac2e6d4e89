"""Pair the start of each statistics statement with its completion.

Events have no correlation id, so they are matched on server, session and statement text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import is_true
from maintlens.functions.timing import elapsed_ms
from maintlens.operators.ordered import OrderedGroups, running_count_if, forward_fill
from maintlens.traces.capture import MAX_DISPLAY_CHARS, is_statistics_statement

STATEMENT_KEYS = ["server", "session_id", "statement"]

_STARTING = "sp_statement_starting"
_COMPLETED = "sp_statement_completed"
_BLOCK_SIZE = 256


def statement_events(events: DataFrame) -> DataFrame:
    """Return the start and completion events of statistics statements, without deduplicating them."""
    sql_prefix = F.substring("sql_text", 1, MAX_DISPLAY_CHARS)
    return events.filter(
        F.col("event_name").isin(_STARTING, _COMPLETED) & is_statistics_statement()
    ).select(
        "event_id",
        "server",
        "session_id",
        "event_time",
        (F.col("event_name") == _STARTING).alias("is_start"),
        sql_prefix.alias("sql_text"),
        F.lower(sql_prefix).alias("statement"),
    )


def _order_newest_first(statements: DataFrame) -> OrderedGroups:
    """Order events by descending time, so that each start follows all of its matching completions."""
    return OrderedGroups.of(
        statements,
        STATEMENT_KEYS,
        [F.desc("event_time"), "is_start", F.desc("event_id")],
    )


def _is_matchable_completion() -> Column:
    return ~F.col("is_start") & F.col("session_id").isNotNull()


def find_nearest_completions(statements: DataFrame) -> DataFrame:
    """Return each start with ``nearest``: the id and time of the earliest matching completion at or after it.

    This takes a single pass, regardless of how often a session repeats a statement.
    """
    completion = F.when(_is_matchable_completion(), F.struct("event_id", "event_time"))
    return (
        _order_newest_first(statements)
        .scan(nearest=forward_fill(completion))
        .result()
        .filter("is_start")
    )


def correlate_statements(statements: DataFrame) -> DataFrame:
    """Left join each start to every matching completion at or after it.

    Session ids are reused, so only the row marked ``is_nearest`` is likely to be the true pair.

    Completions are numbered newest first, so a start matches exactly the first n. Each start is replicated
    only to the blocks containing those completions, which spreads a skewed join key across many tasks.
    """
    numbered = (
        _order_newest_first(statements.distinct())
        .scan(completions=running_count_if(_is_matchable_completion()))
        .result()
    )
    block_id = F.ceil(F.col("completions") / _BLOCK_SIZE)
    ends = (
        numbered.filter(_is_matchable_completion())
        .withColumn("block", block_id)
        .alias("e")
    )
    block_ids = F.when(block_id > 0, F.sequence(F.lit(1), block_id))
    starts = (
        numbered.filter("is_start")
        .withColumn("block", F.explode_outer(block_ids))
        .alias("s")
    )
    join_conditions = [
        F.col(f"s.{key}") == F.col(f"e.{key}") for key in (*STATEMENT_KEYS, "block")
    ]
    return starts.join(
        ends,
        [*join_conditions, F.col("e.completions") <= F.col("s.completions")],
        "left",
    ).select(
        F.col("s.event_id").alias("start_event_id"),
        F.col("e.event_id").alias("end_event_id"),
        "s.server",
        "s.session_id",
        F.col("s.event_time").alias("start_time"),
        F.col("e.event_time").alias("end_time"),
        elapsed_ms("s.event_time", "e.event_time").alias("duration_ms"),
        "s.sql_text",
        is_true(F.col("e.completions") == F.col("s.completions")).alias("is_nearest"),
    )
