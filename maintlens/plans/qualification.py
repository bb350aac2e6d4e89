"""Rules that determine which statistics need an update, and why."""

import math
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import clamp, first_matching_label, is_true
from maintlens.functions.timing import instant, interval
from maintlens.names import STATISTIC_KEY, TABLE, lowercase_names
from maintlens.operators.joins import skew_join
from maintlens.plans.jobs import DEFAULT_THRESHOLD
from maintlens.plans.ordering import filter_drift

# A filtered statistic has drifted when the ratio of table rows to covered rows exceeds this factor.
DRIFT_FACTOR = 2.0


class Tier(NamedTuple):
    """A size bracket that adds ``percent`` percent of the rows from ``above_rows`` to the next tier to the threshold."""

    above_rows: int
    percent: int


TIERS = (
    Tier(0, 0),
    Tier(500, 20),
    Tier(10_000, 15),
    Tier(100_000, 10),
    Tier(1_000_000, 5),
)
MIN_THRESHOLD = 500

# Caps the threshold for large tables at sqrt(SQUARE_ROOT_FACTOR * row count).
SQUARE_ROOT_FACTOR = 1000


def _never_updated() -> Column:
    return is_true(F.col("last_updated").isNull() & (F.col("table_rows") > 0))


def _table_size() -> Column:
    return F.coalesce("table_rows", "row_count")


def _reached_threshold() -> Column:
    return F.col("effective_counter") >= F.col("modification_threshold")


def needs_update(as_of: datetime) -> Column:
    """Return whether a statistic in a job's scope qualifies for an update. Requires ``effective_counter``.

    A statistic that was never computed has no counter and qualifies as soon as its table is non-empty.
    """
    is_stale = instant(as_of) - F.col("last_updated") >= interval(
        timedelta(hours=1)
    ) * F.col("stale_hours")
    return _never_updated() | is_true(
        (F.col("effective_counter") > 0) & (_reached_threshold() | is_stale)
    )


def with_workload_scores(scope: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each statistic's ``workload_score`` for its job's metric, defaulting to 0."""
    metric_scores = scores.select(
        *TABLE,
        F.col("metric").alias("query_store"),
        F.col("score").alias("workload_score"),
    )
    return skew_join(scope, metric_scores, [*TABLE, "query_store"], "left").fillna(
        0, "workload_score"
    )


def qualify(
    scope: DataFrame,
    scores: DataFrame,
    as_of: datetime,
    drift_factor: float = DRIFT_FACTOR,
) -> DataFrame:
    """Filter to the statistics that need an update, adding ``workload_score`` and ``reason``."""
    reason = first_matching_label(
        {
            "NEVER_UPDATED": _never_updated(),
            "FILTERED_DRIFT": filter_drift() > drift_factor,
            "QUERY_STORE_PRIORITY": F.col("workload_score") > 0,
            "THRESHOLD": _reached_threshold(),
        },
        "STALE",
    )
    return with_workload_scores(scope.filter(needs_update(as_of)), scores).withColumn(
        "reason", reason
    )


def tiered_threshold(tiers: tuple[Tier, ...] = TIERS) -> Column:
    """Compute a modification threshold from the table size, or null if the size is unknown.

    A flat threshold can miss a full rewrite of a small table, yet rescan a huge one after a negligible
    change. Here the fraction of rows that must change decreases by tier, subject to a square-root cap.
    Tiers are cumulative, so a larger table never has a lower threshold.
    """
    size = _table_size()
    row_count = F.greatest(size, F.lit(0)).cast("double")
    upper_bounds = [*[tier.above_rows for tier in tiers[1:]], math.inf]
    weighted_rows = sum(
        (clamp(row_count, tier.above_rows, upper_bound) - tier.above_rows)
        * tier.percent
        for tier, upper_bound in zip(tiers, upper_bounds)
    )
    capped = F.least(
        MIN_THRESHOLD + weighted_rows / 100, F.sqrt(row_count * SQUARE_ROOT_FACTOR)
    )
    return F.when(size.isNotNull(), F.ceil(F.greatest(capped, F.lit(MIN_THRESHOLD))))


def with_tiered_thresholds(scope: DataFrame) -> DataFrame:
    """Replace the flat modification threshold with the tiered one for jobs that allow it."""
    threshold = F.when(F.col("allows_tiers"), tiered_threshold())
    return scope.withColumn(
        "modification_threshold", F.coalesce(threshold, "modification_threshold")
    )


def tiered_thresholds(catalog: DataFrame, tiers: tuple[Tier, ...] = TIERS) -> DataFrame:
    """Evaluate each statistic against both its tiered threshold and the flat default."""
    size = _table_size()
    threshold = tiered_threshold(tiers)
    tier_number = 1 + sum((size > tier.above_rows).cast("int") for tier in tiers[1:])
    counter = F.col("modification_counter")
    return lowercase_names(catalog).select(
        "stat_id",
        *STATISTIC_KEY,
        "table_rows",
        counter,
        tier_number.alias("tier"),
        threshold.alias("threshold"),
        (_never_updated() | is_true(counter >= threshold)).alias("qualifies"),
        (_never_updated() | is_true(counter >= DEFAULT_THRESHOLD)).alias(
            "qualifies_flat"
        ),
    )
