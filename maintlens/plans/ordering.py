"""Sort orders for statistics updates, and table priorities for parallel workers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, lookup
from maintlens.functions.timing import epoch_us
from maintlens.names import TABLE, TABLE_NAME_COLUMNS
from maintlens.operators.groups import union_all
from maintlens.operators.ordered import (
    running_count_if,
    with_row_number,
    scan,
    preceding_sum,
)
from maintlens.plans.track_record import with_costs

# Sort orders that need only the catalog and the log, mapped to their output rank columns.
CATALOG_ORDERS = {
    "MODIFICATION_COUNTER": "by_counter",
    "ROWS": "by_rows",
    "PAGE_COUNT": "by_pages",
    "DAYS_STALE": "by_staleness",
    "FILTERED_DRIFT": "by_drift",
    "AUTO_CREATED": "by_origin",
    "MODIFICATION_VELOCITY": "by_velocity",
    "RANDOM": "by_random",
}
SORT_ORDERS = (*CATALOG_ORDERS, "QUERY_STORE")

_MAX_BIGINT = 2**63 - 1


def filter_drift() -> Column:
    """Return the ratio of table rows to rows covered by a filtered statistic, or null if unfiltered."""
    return F.when(
        F.col("stat_filter").isNotNull(), F.try_divide("unfiltered_rows", "row_count")
    )


def urgency(sort_order: ColumnOrName, workload_score: Column) -> list[Column]:
    """Return the integer and ratio sort keys for each row's sort order. Higher values are more urgent."""
    integer_keys = {
        "MODIFICATION_COUNTER": F.col("modification_counter"),
        "ROWS": F.col("table_rows"),
        "PAGE_COUNT": F.col("page_count"),
        "DAYS_STALE": F.coalesce(-epoch_us("last_updated"), F.lit(_MAX_BIGINT)),
        "AUTO_CREATED": (~F.col("auto_created")).cast("bigint"),
        "RANDOM": F.xxhash64("stat_id"),
    }
    ratio_keys = {
        "FILTERED_DRIFT": filter_drift(),
        "MODIFICATION_VELOCITY": F.col("modifications_per_hour"),
        "QUERY_STORE": workload_score,
    }
    return [
        lookup(sort_order, integer_keys).alias("urgency"),
        lookup(sort_order, ratio_keys).alias("urgency_ratio"),
    ]


def most_urgent_first() -> list[Column]:
    """Order by the ``urgency`` columns descending with nulls last, breaking ties by lowest ``stat_id``."""
    return [
        F.desc_nulls_last("urgency"),
        F.desc_nulls_last("urgency_ratio"),
        F.asc("stat_id"),
    ]


def rank_by_catalog_orders(statistics: DataFrame) -> DataFrame:
    """Rank each server's statistics under every catalog order, using a single sort."""
    exploded = statistics.withColumn(
        "sort_order", F.explode(F.lit(list(CATALOG_ORDERS)))
    ).select(
        "stat_id",
        "server",
        "sort_order",
        *urgency("sort_order", workload_score=F.lit(None))
    )
    rank_cols = [
        F.max(F.when(F.col("sort_order") == order, F.col("place"))).alias(name)
        for order, name in CATALOG_ORDERS.items()
    ]
    ranked = with_row_number(
        exploded, ["server", "sort_order"], most_urgent_first(), "place"
    )
    return ranked.groupBy("stat_id", "server").agg(*rank_cols)


def table_priorities(candidates: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rank each server's tables for parallel workers by highest modification counter, then longest estimate.

    Each table sorts just before the candidates that share its highest counter, so a single descending
    scan yields both its best candidate rank and its rank among the tables.
    """
    candidate_costs = with_costs(candidates, outcomes)
    table_totals = candidate_costs.groupBy(*TABLE).agg(
        F.count("*").alias("candidates"),
        F.max("modification_counter").alias("modification_counter"),
        F.sum("cost_ms").alias("estimated_ms"),
    )
    histogram = candidates.groupBy("server", "modification_counter").agg(
        F.count("*").alias("with_this_counter")
    )
    is_table = F.col("candidates").isNotNull()
    ranked = scan(
        union_all([table_totals, histogram]),
        ["server"],
        [
            F.desc("modification_counter"),
            F.desc_nulls_last("estimated_ms"),
            *TABLE_NAME_COLUMNS,
        ],
        more_urgent=preceding_sum("with_this_counter"),
        table_priority=running_count_if(is_table),
    )
    return ranked.filter(is_table).select(
        *TABLE,
        "candidates",
        (F.col("more_urgent") + 1).alias("best_priority"),
        "estimated_ms",
        "table_priority"
    )
