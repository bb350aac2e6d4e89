"""Analysis of concurrent runs: worker groups, overlaps and group-level completion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import first_matching_label, is_true, lookup, percent
from maintlens.functions.timing import elapsed_ms
from maintlens.log.runs import RUN_ORDER, own_completion_pct
from maintlens.names import RUN_KEY
from maintlens.operators.joins import interval_join, skew_join
from maintlens.operators.ordered import (
    OrderedGroups,
    forward_fill,
    preceding_max,
    scan,
    preceding_sum,
)
from maintlens.workspace import materialize

_GROUP_KEY = ["server", "first_run_label"]
_WORKER_COLUMNS = [
    *RUN_KEY,
    *RUN_ORDER,
    "end_time",
    "stats_processed",
    "stats_found",
    "is_timed",
    "is_parallel",
]


def _with_worker_group(runs: DataFrame) -> DataFrame:
    """Add ``first_run_label`` to identify each timed parallel run's worker group; other runs get null.

    In time order, a worker starts a new group if and only if all earlier workers ended before it started.
    This gaps-and-islands approach finds overlap chains of any length with a single sort.
    """
    is_worker = F.col("is_timed") & F.col("is_parallel")
    is_group_start = is_worker & ~is_true(F.col("start_time") <= F.col("busy_until"))
    grouped_runs = (
        OrderedGroups.of(runs, ["server"], RUN_ORDER)
        .scan(busy_until=preceding_max(F.when(is_worker, F.col("end_time"))))
        .scan(first_run_label=forward_fill(F.when(is_group_start, F.col("run_label"))))
    )
    return grouped_runs.result().withColumn(
        "first_run_label", F.when(is_worker, F.col("first_run_label"))
    )


def _aggregate_worker_groups(workers: DataFrame) -> DataFrame:
    totals = workers.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("workers"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("stats_processed").alias("processed"),
        F.max("stats_found").alias("found"),
    )
    return totals.withColumn("completion_pct", percent("processed", "found"))


def worker_groups(runs: DataFrame) -> DataFrame:
    """Return one row per group of parallel runs that overlap directly or transitively and thus share a queue."""
    return _aggregate_worker_groups(
        _with_worker_group(
            runs.filter("is_timed AND is_parallel").select(*_WORKER_COLUMNS)
        )
    )


def with_completion(runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each run with ``completion_pct`` (null unless gradable), its ``basis`` and ``extra_cols``.

    Each parallel worker processes only part of the queue, so a worker that stopped with work remaining is
    assigned its group's completion percentage.
    """
    status_cols = ["is_killed", "is_gradable", "stop_reason", "stats_remaining"]
    grouped_runs = _with_worker_group(
        runs.select(*_WORKER_COLUMNS, *status_cols, *extra_cols)
    )
    group_completion = _aggregate_worker_groups(grouped_runs).select(
        *_GROUP_KEY, F.col("completion_pct").alias("group_pct")
    )
    is_parallel_complete = F.col("stop_reason") == "PARALLEL_COMPLETE"
    basis = first_matching_label(
        {
            "BY_DESIGN": ~F.col("is_gradable"),
            "KILLED": F.col("is_killed"),
            "DRAINED": is_parallel_complete & (F.col("stats_remaining") == 0),
            "GROUP": is_parallel_complete & F.col("first_run_label").isNotNull(),
        },
        "OWN",
    )
    completion_pct = lookup(
        "basis",
        {"DRAINED": 100.0, "GROUP": F.col("group_pct"), "OWN": own_completion_pct()},
    )
    joined = skew_join(grouped_runs, group_completion, _GROUP_KEY, "left")
    return joined.withColumn("basis", basis).withColumn(
        "completion_pct", completion_pct
    )


def run_completion(runs: DataFrame) -> DataFrame:
    """Return the completion percentage of each gradable run."""
    return (
        with_completion(runs)
        .filter("is_gradable")
        .select(*RUN_KEY, "basis", "completion_pct")
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return pairs of timed runs on the same server where the later run starts within the earlier run's interval."""
    run_struct = F.struct(*RUN_ORDER, "end_time", "run_label", "is_parallel")
    timed_runs = materialize(
        runs.filter("is_timed").select("server", run_struct.alias("run"))
    )
    pairs = interval_join(
        timed_runs.withColumnRenamed("run", "later"),
        timed_runs.withColumnRenamed("run", "earlier"),
        ["server"],
        at="later.start_time",
        start="earlier.start_time",
        end="earlier.end_time",
    )
    overlap_end = F.least("earlier.end_time", "later.end_time")
    return pairs.filter(F.col("earlier") < F.col("later")).select(
        "server",
        F.col("earlier.run_label").alias("first_run"),
        F.col("later.run_label").alias("second_run"),
        F.col("later.start_time").alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        elapsed_ms("later.start_time", overlap_end).alias("overlap_ms"),
        (F.col("earlier.is_parallel") & F.col("later.is_parallel")).alias(
            "both_parallel"
        ),
    )


def unintended_overlaps(runs: DataFrame) -> DataFrame:
    """Count the runs already active when each timed run started, excluding overlaps between parallel workers.

    A sweep line over start and end events counts overlaps without generating the pairs.
    """
    delta = F.col("step")
    events = (
        runs.filter("is_timed")
        .select(
            *RUN_KEY,
            *RUN_ORDER,
            "end_time",
            "is_parallel",
            F.explode(F.lit([1, -1])).alias("step")
        )
        .withColumn(
            "time", F.when(delta == 1, F.col("start_time")).otherwise(F.col("end_time"))
        )
    )
    active_counts = scan(
        events.drop("end_time"),
        ["server"],
        ["time", delta.desc(), "start_log_id"],
        active=preceding_sum(delta),
        active_serial=preceding_sum(F.when(~F.col("is_parallel"), delta)),
    )
    overlap_count = F.when(F.col("is_parallel"), F.col("active_serial")).otherwise(
        F.col("active")
    )
    return active_counts.filter(delta == 1).select(
        *RUN_KEY, "start_time", overlap_count.alias("clashes")
    )
