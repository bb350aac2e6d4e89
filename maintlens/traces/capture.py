"""Capture rules that select the engine events relevant to statistics maintenance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, int_divide
from maintlens.operators.joins import skew_join

# Schema lock, row lock, page I/O, parallelism and network waits.
WATCHED_WAITS = (
    "LCK_M_SCH_S",
    "LCK_M_SCH_M",
    "LCK_M_U",
    "LCK_M_X",
    "PAGEIOLATCH_SH",
    "PAGEIOLATCH_EX",
    "CXPACKET",
    "NETWORK_IO",
)

# Lock timeout, deadlock victim, statement terminated, arithmetic overflow.
WATCHED_ERRORS = (1222, 1205, 3621, 8115)

SPILL_EVENTS = ("sort_warning", "hash_warning")

MIN_ERROR_SEVERITY = 11
LONG_WAIT_US = 1_000_000
SLOW_STATEMENT_US = 10_000_000

# Length of the SQL text prefix stored in event tables and used to match starts with completions.
MAX_DISPLAY_CHARS = 200


def is_statistics_statement() -> Column:
    """Return whether ``sql_text`` contains UPDATE STATISTICS (case-insensitive)."""
    return F.lower("sql_text").contains("update statistics")


def micros_to_millis(microseconds: ColumnOrName) -> Column:
    """Convert microseconds to milliseconds, truncating the result."""
    return int_divide(microseconds, 1000)


def is_watched_long_wait() -> Column:
    """Return whether an event is a long wait whose ``wait_type`` is in ``WATCHED_WAITS``."""
    is_long = (F.col("event_name") == "wait_completed") & (
        F.col("duration_us") > LONG_WAIT_US
    )
    return is_long & F.col("wait_type").isin(*WATCHED_WAITS)


def _wait_types(wait_type_map: DataFrame) -> DataFrame:
    return wait_type_map.filter(F.col("map_name") == "wait_types").select(
        "engine_version",
        F.col("map_key").alias("wait_key"),
        F.col("map_value").alias("wait_type"),
    )


def with_wait_types(
    events: DataFrame, servers: DataFrame, wait_type_map: DataFrame
) -> DataFrame:
    """Add ``wait_type`` by looking up ``wait_key``. The mapping differs between engine versions."""
    events_with_version = skew_join(
        events, servers.select("server", "engine_version"), ["server"], "left"
    )
    return skew_join(
        events_with_version,
        _wait_types(wait_type_map),
        ["engine_version", "wait_key"],
        "left",
    )


def filter_captured_events(
    events: DataFrame, servers: DataFrame, wait_type_map: DataFrame
) -> DataFrame:
    """Filter events by the capture rule for their type and project them to the storage schema."""
    is_stats_update = is_statistics_statement()
    rules = {
        (
            "sp_statement_starting",
            "sql_statement_starting",
            *SPILL_EVENTS,
        ): is_stats_update,
        ("sp_statement_completed",): is_stats_update
        | F.col("sql_text").ilike("%run_stats_upkeep%"),
        ("sql_statement_completed",): is_stats_update
        & (F.col("duration_us") > SLOW_STATEMENT_US),
        ("error_reported",): (F.col("severity") >= MIN_ERROR_SEVERITY)
        | F.col("error_number").isin(*WATCHED_ERRORS),
        ("wait_completed",): F.col("duration_us") > LONG_WAIT_US,
        ("lock_escalation", "attention", "xml_deadlock_report"): F.lit(True),
    }
    event_name = F.col("event_name")
    matches_rule = F.coalesce(
        *[F.when(event_name.isin(*names), rule) for names, rule in rules.items()]
    )
    return (
        with_wait_types(events.filter(matches_rule), servers, wait_type_map)
        .filter((event_name != "wait_completed") | is_watched_long_wait())
        .select(
            "event_id",
            "server",
            "event_name",
            "event_time",
            "session_id",
            F.lower("database_name").alias("database_name"),
            micros_to_millis("duration_us").alias("duration_ms"),
            micros_to_millis("cpu_time_us").alias("cpu_ms"),
            "logical_reads",
            "wait_type",
            F.substring("sql_text", 1, MAX_DISPLAY_CHARS).alias("sql_text"),
        )
    )


def missing_wait_types(servers: DataFrame, wait_type_map: DataFrame) -> DataFrame:
    """Return each server's watched wait keys and the watched wait types missing from its engine version.

    If no wait type resolves, the key list is ``-1`` so that a filter built from it matches nothing.
    """
    waits_by_version = (
        _wait_types(wait_type_map)
        .filter(F.col("wait_type").isin(*WATCHED_WAITS))
        .groupBy("engine_version")
        .agg(
            F.sort_array(F.collect_set("wait_key")).alias("keys"),
            F.collect_set("wait_type").alias("known"),
        )
    )
    missing_types = F.array_except(
        F.lit(list(WATCHED_WAITS)), F.coalesce("known", F.array())
    )
    return skew_join(servers, waits_by_version, ["engine_version"], "left").select(
        "server",
        F.coalesce(
            F.array_join(F.col("keys").cast("array<string>"), ", "), F.lit("-1")
        ).alias("wait_keys"),
        F.array_join(missing_types, ", ").alias("missing"),
        F.size(missing_types).alias("missing_count"),
    )
