"""Parse statistics updates, the log's fact rows, and aggregate them per run."""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import (
    ColumnOrName,
    to_column,
    first_matching_label,
    is_true,
    percent,
    sum_if,
)
from maintlens.functions.timing import duration_ms
from maintlens.functions.versions import (
    IDLE_TIME_AND_PASS_LOGGING_VERSION,
    version_at_least,
)
from maintlens.log.kinds import UPDATE
from maintlens.names import RUN_KEY, STATISTIC_KEY, lowercase_names
from maintlens.operators.joins import skew_join
from maintlens.workspace import stage

# Error message prefixes that mark a statistic as skipped rather than attempted.
SKIP_PREFIXES = ("SKIPPED:", "TOCTOU_SKIP")

UPDATE_ORDER = ["start_time", "log_id"]

RUN_TOTALS = {
    "updates": "count(*)",
    "failed_updates": "count_if(failed)",
    "scored_updates": "count_if(scored)",
    "timed_updates": "count(duration_ms)",
    "update_ms": "coalesce(sum(duration_ms), 0)",
}
PASS_TOTALS = (
    "mop_up_updates",
    "priority_updates",
    "scored_updates",
    "mop_up_ms",
    "missing_page_count",
)

# The update columns required to compute all per-run totals.
TOTALS_INPUT_COLUMNS = [
    *RUN_KEY,
    "failed",
    "scored",
    "duration_ms",
    "position",
    "from_mop_up",
    "qualify_reason",
    "page_count",
]


def update_order() -> Column:
    """Return a struct sort key that orders updates chronologically."""
    return F.struct(*UPDATE_ORDER)


@cache
def is_skip_marker() -> Column:
    """Return whether a log row only records that a statistic was skipped."""
    is_skipped, is_toctou_skip = (
        F.col("error_message").startswith(prefix) for prefix in SKIP_PREFIXES
    )
    return UPDATE.matches() & is_true(is_skipped | is_toctou_skip)


def update_outcomes(log: DataFrame) -> DataFrame:
    """Return one row per update with the ``with_outcomes`` columns, without parsing its XML."""
    return with_outcomes(log.filter(UPDATE.matches() & ~is_skip_marker()))


def with_outcomes(updates: DataFrame) -> DataFrame:
    """Lowercase the names and add ``duration_ms``, ``failed`` and ``succeeded`` (both false for an open update)."""
    failed = is_true(F.col("error_number") != 0)
    return lowercase_names(updates).withColumns(
        {
            "duration_ms": duration_ms("start_time", "end_time"),
            "failed": failed,
            "succeeded": ~failed & F.col("end_time").isNotNull(),
        }
    )


def is_scored() -> Column:
    """Return whether any query CPU time was recorded for an update's table."""
    return is_true(F.col("cpu_ms") > 0)


def with_context(outcomes: DataFrame) -> DataFrame:
    """Add each update's parsed XML fields and the ``scored`` flag."""
    return UPDATE.parse(outcomes).withColumn("scored", is_scored())


def parse_updates(log: DataFrame) -> DataFrame:
    """Return one row per update with its outcome and all parsed fields."""
    return with_context(update_outcomes(log)).drop(
        "command_type", "command", "extended_info", "has_fields"
    )


def run_totals(updates: DataFrame) -> DataFrame:
    """Compute the additive ``RUN_TOTALS`` per server and run label."""
    agg_exprs = [F.expr(f"{expr} AS {name}") for name, expr in RUN_TOTALS.items()]
    return updates.filter("run_label IS NOT NULL").groupBy(*RUN_KEY).agg(*agg_exprs)


@cache
def _counts_per_run() -> dict[str, Column]:
    """Build ``RUN_TOTALS`` plus tagged and inferred ``PASS_TOTALS``; a run's version determines which applies."""
    agg_exprs = {name: F.expr(expr) for name, expr in RUN_TOTALS.items()}
    for variant, mop_up in (
        ("tagged", is_mop_up(F.lit(True))),
        ("inferred", is_mop_up(F.lit(False))),
    ):
        pass_exprs = [
            F.count_if(mop_up),
            F.count_if(~mop_up),
            F.count_if(~mop_up & F.col("scored")),
            sum_if(mop_up, "duration_ms"),
            F.count_if(mop_up & F.col("page_count").isNull()),
        ]
        agg_exprs |= {
            f"{variant}_{name}": expr
            for name, expr in zip(PASS_TOTALS, pass_exprs, strict=True)
        }
    return agg_exprs


def with_totals_struct(
    runs: DataFrame, updates: DataFrame, names: Collection[str] | None = None
) -> DataFrame:
    """Add a ``totals`` struct of the named update totals (all by default); null for a run without updates."""
    agg_exprs = {**_counts_per_run(), "last_position": F.max("position")}
    totals_struct = F.struct(
        *[agg_exprs[name].alias(name) for name in names or agg_exprs]
    ).alias("totals")
    return runs.join(
        updates.filter("run_label IS NOT NULL").groupBy(*RUN_KEY).agg(totals_struct),
        RUN_KEY,
        "left",
    )


def with_totals(runs: DataFrame, updates: DataFrame, *names: str) -> DataFrame:
    """Add the named totals as columns, reusing the ``totals`` struct if present. Counts default to 0."""
    enriched = (
        runs if "totals" in runs.columns else with_totals_struct(runs, updates, names)
    )
    exprs = [
        f"totals.{name}" if name == "last_position" else f"coalesce(totals.{name}, 0)"
        for name in names
    ]
    return enriched.selectExpr(
        "* EXCEPT (totals)", *[f"{expr} AS {name}" for expr, name in zip(exprs, names)]
    )


def with_update_totals(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``RUN_TOTALS`` and ``coverage_pct``, the percentage of scored updates, to each run."""
    return with_totals(runs, updates, *RUN_TOTALS).withColumn(
        "coverage_pct", percent("scored_updates", "updates")
    )


def with_pass_totals(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``PASS_TOTALS``, the metrics for the priority and mop-up passes, to each run."""
    variant_names = [
        f"{variant}_{name}"
        for variant in ("tagged", "inferred")
        for name in PASS_TOTALS
    ]
    pass_totals = {
        name: F.expr(f"if(logs_pass, tagged_{name}, inferred_{name})")
        for name in PASS_TOTALS
    }
    return (
        with_totals(runs, updates, *variant_names)
        .withColumn("logs_pass", logs_pass())
        .withColumns(pass_totals)
    )


def coverage_pct() -> Column:
    """Aggregate per-run totals into the overall percentage of scored updates."""
    return percent(F.sum("scored_updates"), F.sum("updates"))


def mean_update_ms() -> Column:
    """Aggregate per-run totals into the overall mean update duration."""
    return F.try_divide(F.sum("update_ms"), F.sum("timed_updates"))


def quartile(position: ColumnOrName) -> Column:
    """Return the quartile (1 to 4) of an update's position within its run. Requires ``last_position``."""
    position = to_column(position)
    return F.when(
        position > 0, F.ceil(F.try_divide(position * 4.0, "last_position"))
    ).cast("int")


def logs_pass() -> Column:
    """Return whether a run's version tags each update with the pass that found it."""
    return version_at_least("version", IDLE_TIME_AND_PASS_LOGGING_VERSION)


def is_mop_up(pass_is_logged: Column) -> Column:
    """Return whether an update came from the mop-up pass.

    Without a reliable tag, falls back to ``qualify_reason``, which also matches priority-pass leftovers.
    """
    tagged = F.when(pass_is_logged, F.col("from_mop_up") == 1)
    return F.coalesce(tagged, F.col("qualify_reason").eqNullSafe("MOP_UP"))


def update_facts(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the typed fact table with the keys, outcome, position quartile and pass of every update."""
    status = first_matching_label(
        {"FAILED": F.col("failed"), "SUCCEEDED": F.col("succeeded")}, "OPEN"
    )
    columns = [
        "log_id",
        *STATISTIC_KEY,
        "start_time",
        "run_label",
        "position",
        "duration_ms",
    ]
    facts = stage(
        updates.select(
            *columns, status.alias("status"), "from_mop_up", "qualify_reason"
        ),
        "updates",
    )
    last_positions = facts.groupBy(*RUN_KEY).agg(
        F.max("position").alias("last_position")
    )
    run_attributes = runs.select(*RUN_KEY, logs_pass().alias("logs_pass")).join(
        last_positions, RUN_KEY
    )
    return skew_join(facts, run_attributes, RUN_KEY, "left").select(
        *columns,
        "status",
        quartile("position").alias("quartile"),
        is_mop_up(F.col("logs_pass")).alias("is_mop_up"),
    )
