"""Reconstruct maintenance runs from their START and END markers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import is_true, percent
from maintlens.functions.timing import duration_ms
from maintlens.functions.xml import with_xml_fields
from maintlens.log.kinds import DENIED, END, START
from maintlens.names import RUN_KEY
from maintlens.operators.groups import union_all
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import forward_fill, scan

START_FIELDS = [name for name in START.fields if name != "run_label"]
END_FIELDS = [name for name in END.fields if name != "run_label"]
PARAMETERS = {name: START.fields[name] for name in START_FIELDS if name != "version"}

RUN_ORDER = ["start_time", "start_log_id"]

_END_PREFERENCE = (
    "if(end_log_id IS NULL, NULL, struct(NOT stop_reason <=> 'KILLED', end_log_id))"
)


def run_order() -> Column:
    """Return a struct sort key that orders runs chronologically."""
    return F.struct(*RUN_ORDER)


def latest_runs_first() -> list[Column]:
    """Return sort expressions that order runs from newest to oldest."""
    return [F.desc(name) for name in RUN_ORDER]


def own_completion_pct() -> Column:
    """Return the statistics a run processed as a percentage of those it found."""
    return percent("stats_processed", "stats_found")


def parse_markers(log: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse labelled START and END markers into partial runs in one scan, keeping ``passthrough_columns``.

    Run parameters are left as strings.
    """
    markers = log.filter(
        F.col("command_type").isin(START.command_type, END.command_type)
    )
    markers = markers.withColumns(
        {kind.root: kind.own_document() for kind in (START, END)}
    )
    for kind, label_column in ((START, "start_label"), (END, "end_label")):
        fields = {
            label_column if name == "run_label" else name: element
            for name, element in kind.fields.items()
        }
        markers = with_xml_fields(markers, kind.root, kind.root, fields, END.integers)
    return markers.selectExpr(
        "server",
        "coalesce(start_label, end_label) AS run_label",
        "if(command_type = 'RUN_START', log_id, NULL) AS start_log_id",
        "if(command_type = 'RUN_START', start_time, NULL) AS start_time",
        *START_FIELDS,
        "if(command_type = 'RUN_END', log_id, NULL) AS end_log_id",
        "if(command_type = 'RUN_END', end_time, NULL) AS end_time",
        *END_FIELDS,
        *passthrough_columns,
    ).filter("run_label IS NOT NULL")


def settle_markers(
    partial_runs: DataFrame, *totals: Column, packed: bool = False
) -> DataFrame:
    """Deduplicate and merge partial runs into one row per server and run label.

    Keeps the first START and the last END written, preferring a real END over one written by cleanup.
    The result has the same schema as the input, so a streaming job can merge it again with new rows.

    If ``packed``, each marker is selected once as a struct instead of once per field. This is faster when
    all fields are needed, but prevents column pruning.
    """
    input_columns = set(partial_runs.columns)
    start_columns = [
        name
        for name in ("start_log_id", "start_time", *START_FIELDS)
        if name in input_columns
    ]
    end_columns = [
        name
        for name in ("end_log_id", "end_time", *END_FIELDS)
        if name in input_columns
    ]
    if packed:
        start = F.expr(
            f"min_by(struct({', '.join(start_columns)}), start_log_id) AS _start"
        )
        end = F.expr(
            f"max_by(struct({', '.join(end_columns)}), {_END_PREFERENCE}) AS _end"
        )
        merged = partial_runs.groupBy(*RUN_KEY).agg(start, end, *totals)
        return merged.select(
            *RUN_KEY,
            "_start.*",
            "_end.*",
            *merged.drop(*RUN_KEY, "_start", "_end").columns,
        )
    return partial_runs.groupBy(*RUN_KEY).agg(
        *[F.expr(f"min_by({name}, start_log_id) AS {name}") for name in start_columns],
        *[
            F.expr(f"max_by({name}, {_END_PREFERENCE}) AS {name}")
            for name in end_columns
        ],
        *totals,
    )


def is_killed() -> Column:
    """Return whether a run has no END marker, or only one written by cleanup."""
    return F.expr("end_log_id IS NULL OR stop_reason <=> 'KILLED'")


def typed_parameters() -> dict[str, Column]:
    """Return the numeric START parameters cast to integers, plus a ``parameters`` array of all raw strings."""
    integer_casts = {
        name: F.expr(f"try_cast({name} AS bigint)") for name in START.integers
    }
    return {**integer_casts, "parameters": F.expr(f"array({', '.join(PARAMETERS)})")}


def assemble_runs(log: DataFrame, packed: bool = False) -> DataFrame:
    """Return one row per run, with the typed fields of both markers and these derived columns:

    * ``parameters``: the logged settings, as a string array in ``PARAMETERS`` order
    * ``duration_ms`` and ``is_killed``; a run that isn't killed is considered finished
    * ``is_timed``: the run finished and has a valid duration
    * ``is_parallel``: the run is one of several workers that share a queue
    * ``is_gradable``: false for an expected stop on a secondary replica, where there is nothing to maintain

    Set ``packed`` when every column is needed; see ``settle_markers``.
    """
    return runs_from_markers(parse_markers(log), packed)


def runs_from_markers(partial_runs: DataFrame, packed: bool = False) -> DataFrame:
    """Build the same result as ``assemble_runs`` from already parsed markers."""
    merged = settle_markers(partial_runs, packed=packed).filter(
        "start_log_id IS NOT NULL"
    )
    typed = merged.withColumns(
        {
            **typed_parameters(),
            "duration_ms": duration_ms("start_time", "end_time"),
            "is_killed": is_killed(),
        }
    )
    return typed.selectExpr(
        "*",
        "NOT is_killed AND duration_ms IS NOT NULL AS is_timed",
        "stats_in_parallel <=> 'Y' AS is_parallel",
        "NOT (stop_reason <=> 'AG_SECONDARY' AND stats_found <=> 0) AS is_gradable",
    )


def run_history(log: DataFrame) -> DataFrame:
    """Build the raw monitoring view by left-joining STARTs to ENDs on the run key, without deduplication."""
    starts = START.parse(log.filter(START.matches())).select(
        *RUN_KEY, F.col("log_id").alias("start_log_id"), "start_time"
    )
    ends = END.parse(log.filter(END.matches())).select(
        *RUN_KEY,
        F.col("log_id").alias("end_log_id"),
        "stop_reason",
        "stats_processed",
        "stats_remaining",
    )
    return skew_join(starts, ends, RUN_KEY, "left").select(
        "start_log_id",
        "end_log_id",
        *RUN_KEY,
        "start_time",
        F.when(F.col("end_log_id").isNull(), "KILLED")
        .otherwise("Completed")
        .alias("status"),
        "stop_reason",
        F.col("stats_processed").alias("processed"),
        F.col("stats_remaining").alias("remaining"),
    )


def denied_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return start attempts denied because the lock was held, with the run in progress at the time."""
    denials = DENIED.parse(log.filter(DENIED.matches())).select(
        "server", "start_time", "log_id", *DENIED.fields
    )
    starts = runs.select(
        "server", *RUN_ORDER, F.struct("run_label", "end_time").alias("run")
    )
    timeline = scan(
        union_all([starts, denials]),
        ["server"],
        ["start_time", F.asc_nulls_last("start_log_id"), "log_id"],
        latest=forward_fill("run"),
    )
    is_running = ~is_true(F.col("latest.end_time") < F.col("start_time"))
    return timeline.filter(F.col("log_id").isNotNull()).select(
        "log_id",
        "server",
        F.col("start_time").alias("denied_at"),
        *DENIED.fields,
        duration_ms("lock_acquired_at", "start_time").alias("held_ms"),
        F.when(is_running, F.col("latest.run_label")).alias("blocking_run"),
    )
