"""Per-statistic update history from the command log: baseline modification counters and update durations."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import or_zero
from maintlens.functions.timing import elapsed, instant
from maintlens.log.updates import UPDATE_ORDER
from maintlens.names import STATISTIC_KEY
from maintlens.operators.groups import top_n
from maintlens.workspace import stage

ESTIMATE_SAMPLES = 10

_MICROSECOND = timedelta(microseconds=1)


def _baseline() -> Column:
    """Build an aggregate over successful updates that selects the latest one with a non-null counter."""
    logged_update = F.struct(*UPDATE_ORDER, "modification_counter")
    return F.max(F.when(F.isnotnull("modification_counter"), logged_update)).alias(
        "baseline"
    )


def _success_aggregates() -> list[Column]:
    return [
        F.count("*").alias("past_updates"),
        F.max("duration_ms").alias("longest_ms"),
    ]


def with_update_history(
    statistics: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Add effective counters, success metrics and estimated costs.

    The log is read once and aggregated to one row per statistic before it is joined to the catalog.
    """
    required_columns = [
        *STATISTIC_KEY,
        *UPDATE_ORDER,
        "succeeded",
        "modification_counter",
        "duration_ms",
    ]
    successes = stage(updates.filter("succeeded").select(required_columns), "successes")
    history = with_costs(
        successes.groupBy(*STATISTIC_KEY).agg(_baseline(), *_success_aggregates()),
        successes,
    )
    return _with_changes_since_baseline(
        statistics.join(history, STATISTIC_KEY, "left"), as_of
    ).withColumn("cost_ms", or_zero("cost_ms"))


def with_effective_counters(
    statistics: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the modification count and hourly rate since the last logged update. Catalog names must be lowercase."""
    baselines = updates.filter("succeeded").groupBy(*STATISTIC_KEY).agg(_baseline())
    return _with_changes_since_baseline(
        statistics.join(baselines, STATISTIC_KEY, "left"), as_of
    )


def _with_changes_since_baseline(statistics: DataFrame, as_of: datetime) -> DataFrame:
    """Add the counter delta and hourly rate. A counter below its baseline was reset, so its full value is used."""
    counter = F.col("modification_counter")
    logged_counter = F.col("baseline.modification_counter")
    effective_counter = F.when(
        counter >= logged_counter, counter - logged_counter
    ).otherwise(counter)
    baseline_time = F.coalesce("baseline.start_time", "last_updated")
    elapsed_hours = elapsed(baseline_time, instant(as_of), _MICROSECOND) / (
        timedelta(hours=1) / _MICROSECOND
    )
    new_columns = {
        "baseline_log_id": F.col("baseline.log_id"),
        "logged_counter": logged_counter,
        "effective_counter": effective_counter,
        "modifications_per_hour": F.when(
            elapsed_hours > 0, effective_counter / elapsed_hours
        ),
    }
    return statistics.withColumns(new_columns).drop("baseline")


def with_success_metrics(statistics: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the count (``past_updates``) and maximum duration (``longest_ms``) of successful updates; null if none."""
    return statistics.join(
        outcomes.filter("succeeded")
        .groupBy(*STATISTIC_KEY)
        .agg(*_success_aggregates()),
        STATISTIC_KEY,
        "left",
    )


def duration_estimates(
    outcomes: DataFrame, max_samples: int = ESTIMATE_SAMPLES
) -> DataFrame:
    """Estimate each statistic's update duration from its most recent successful updates.

    Uses the maximum because a single outlier can overrun a maintenance window.
    """
    timed_updates = outcomes.filter(
        F.col("succeeded") & F.col("duration_ms").isNotNull()
    )
    latest = top_n(
        timed_updates,
        STATISTIC_KEY,
        [F.desc(name) for name in UPDATE_ORDER],
        max_samples,
        "recency",
    )
    return latest.groupBy(*STATISTIC_KEY).agg(
        F.count("*").alias("samples"),
        F.max("duration_ms").alias("estimate_ms"),
        F.min_by("duration_ms", "recency").alias("last_ms"),
    )


def with_costs(statistics: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``cost_ms``: the statistic's estimated update duration, or 0 if it has no history."""
    estimates = duration_estimates(outcomes).select(
        *STATISTIC_KEY, F.col("estimate_ms").alias("cost_ms")
    )
    return statistics.join(estimates, STATISTIC_KEY, "left").withColumn(
        "cost_ms", or_zero("cost_ms")
    )
