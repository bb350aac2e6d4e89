"""Maintenance cost reports: expensive tables, slow statistics, heaps and sample rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.functions.basics import is_true, lookup, percent, sum_if
from maintlens.functions.timing import week_start
from maintlens.log.updates import UPDATE_ORDER, update_order
from maintlens.names import (
    STATISTIC_KEY,
    STATISTIC_NAME_COLUMNS,
    TABLE,
    TABLE_NAME_COLUMNS,
    name_sort_order,
)
from maintlens.operators.groups import top_n, with_group_totals
from maintlens.operators.ordered import previous_non_null, scan

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Accuracy for percentile_approx. The relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 5_000

# HyperLogLog precision: 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14

# Update columns required by the sampling report. Sorting reads them twice, so materialize them first.
SAMPLING_COLUMNS = [*STATISTIC_KEY, *UPDATE_ORDER, "succeeded", "sample_percent"]

# A sample rate that has at least halved and is at or below this percentage gives an unreliable histogram.
LOW_SAMPLE_PCT = 10


def _data_status(is_available: Column) -> Column:
    return F.when(is_available, "AVAILABLE").otherwise("UNAVAILABLE")


def _filter_timed_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(F.col("duration_ms").isNotNull())


def statistic_totals(updates: DataFrame) -> DataFrame:
    """Aggregate timed updates per statistic. Pass the result to reports as ``totals`` to avoid another scan."""
    return (
        _filter_timed_updates(updates)
        .groupBy(*STATISTIC_KEY)
        .agg(
            F.count("*").alias("updates"),
            F.avg("duration_ms").alias("mean_ms"),
            F.max("duration_ms").alias("max_ms"),
            F.avg("sample_percent").alias("avg_sample_pct"),
            F.sum("duration_ms").alias("total_ms"),
            F.bool_or("scored").alias("scored"),
        )
    )


def top_tables(
    updates: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return each server's top tables by maintenance time, with their share of the server total."""
    statistics = statistic_totals(updates) if totals is None else totals
    table_totals = statistics.groupBy(*TABLE).agg(
        F.sum("total_ms").alias("total_ms"),
        F.sum("updates").alias("updates"),
        F.count("statistics_name").alias("statistics"),
        F.max("max_ms").alias("max_ms"),
        _data_status(F.bool_or("scored")).alias("impact_data_status"),
    )
    table_totals = with_group_totals(
        table_totals, ["server"], server_ms=F.sum("total_ms")
    )
    sort_order = [F.desc("total_ms"), *name_sort_order(TABLE_NAME_COLUMNS)]
    return top_n(
        table_totals, ["server"], sort_order, thresholds.top_n, "cost_rank"
    ).select(
        "server",
        "cost_rank",
        *TABLE_NAME_COLUMNS,
        "total_ms",
        "updates",
        "statistics",
        "max_ms",
        percent("total_ms", "server_ms").alias("share_pct"),
        "impact_data_status",
    )


def slow_statistics(
    updates: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return statistics whose mean update duration exceeds the long-running threshold."""
    statistics = statistic_totals(updates) if totals is None else totals
    return statistics.filter(
        F.col("mean_ms") > thresholds.long_running_minutes * 60_000
    ).drop("total_ms", "scored")


def long_running_statistics(
    updates: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the top N slow statistics per server, ranked by mean update duration."""
    sort_order = [F.desc("mean_ms"), *name_sort_order(STATISTIC_NAME_COLUMNS)]
    return top_n(
        slow_statistics(updates, thresholds, totals),
        ["server"],
        sort_order,
        thresholds.top_n,
        "slow_rank",
    ).select(
        "server",
        "slow_rank",
        *STATISTIC_NAME_COLUMNS,
        "updates",
        (F.col("mean_ms") / 1000).alias("avg_duration_sec"),
        (F.col("max_ms") / 1000).alias("max_duration_sec"),
        "avg_sample_pct",
        _data_status(F.col("avg_sample_pct").isNotNull()).alias("sample_data_status"),
    )


def heap_time_share(
    updates: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the share of maintenance time spent on heaps for each server with heap updates."""
    is_heap = F.col("is_heap") == 1
    server_totals = (
        _filter_timed_updates(updates)
        .groupBy("server")
        .agg(
            F.count_if(is_heap).alias("heap_updates"),
            F.count_distinct(F.when(is_heap, F.struct(*TABLE_NAME_COLUMNS))).alias(
                "heap_tables"
            ),
            sum_if(is_heap, "duration_ms").alias("heap_ms"),
            sum_if(F.col("is_heap").isNull(), "duration_ms").alias("unknown_ms"),
            F.sum("duration_ms").alias("total_ms"),
        )
    )
    heap_pct = percent("heap_ms", "total_ms")
    return server_totals.filter(F.col("heap_updates") > 0).withColumns(
        {"heap_pct": heap_pct, "over_budget": is_true(heap_pct > thresholds.heap_pct)}
    )


def sample_rate_degradation(updates: DataFrame) -> DataFrame:
    """Return statistics whose sample rate dropped between their first and latest successful updates."""
    sample_rate = F.col("sample_percent")
    sampled_updates = updates.filter(
        F.col("succeeded") & sample_rate.isNotNull()
    ).select(SAMPLING_COLUMNS)
    with_previous = scan(
        sampled_updates,
        STATISTIC_KEY,
        UPDATE_ORDER,
        previous=previous_non_null(sample_rate),
    )
    statistics = with_previous.groupBy(*STATISTIC_KEY).agg(
        F.count("*").alias("updates"),
        F.min_by(sample_rate, update_order()).alias("first_pct"),
        F.max_by(sample_rate, update_order()).alias("last_pct"),
        F.min(sample_rate).alias("lowest_pct"),
        F.count_if(sample_rate < F.col("previous")).alias("drops"),
        F.count_if(sample_rate > F.col("previous")).alias("rises"),
    )
    first_pct = F.col("first_pct")
    last_pct = F.col("last_pct")
    return statistics.filter(last_pct < first_pct).withColumn(
        "critical", (last_pct <= LOW_SAMPLE_PCT) & (last_pct <= first_pct / 2)
    )


def duration_percentiles(outcomes: DataFrame) -> DataFrame:
    """Compute approximate percentiles of successful update durations, per server and fleet-wide."""
    percentiles = (
        _filter_timed_updates(outcomes.filter("succeeded"))
        .rollup("server")
        .agg(
            (F.grouping("server") == 1).alias("is_fleet"),
            F.count("*").alias("updates"),
            F.max("duration_ms").alias("max_ms"),
            F.percentile_approx(
                "duration_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return percentiles.select(
        F.when(F.col("is_fleet"), "FLEET").otherwise("SERVER").alias("scope"),
        F.when(F.col("is_fleet"), "*").otherwise(F.col("server")).alias("server"),
        "updates",
        "max_ms",
        *[
            F.get("quantiles", index).alias(name)
            for index, name in enumerate(QUANTILES)
        ],
    )


def maintained_statistics_estimate(outcomes: DataFrame) -> DataFrame:
    """Estimate distinct statistics and tables refreshed per day, per week and overall from daily HLL sketches."""

    def build_hll_sketch(key_columns: list[str]) -> Column:
        # xxhash64 skips nulls, so hash each column's null flag too to avoid collisions.
        key_hash = F.xxhash64(*key_columns, *[F.isnull(name) for name in key_columns])
        return F.hll_sketch_agg(key_hash, SKETCH_PRECISION)

    daily_sketches = (
        outcomes.filter("succeeded")
        .groupBy(F.col("start_time").cast("date").alias("day"))
        .agg(
            F.count("*").alias("updates"),
            build_hll_sketch(STATISTIC_KEY).alias("statistics"),
            build_hll_sketch(TABLE).alias("tables"),
        )
    )
    return (
        daily_sketches.withColumn("grain", F.explode(F.lit(["DAY", "WEEK", "ALL"])))
        .withColumn(
            "period", lookup("grain", {"DAY": F.col("day"), "WEEK": week_start("day")})
        )
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("updates").alias("updates"),
            F.hll_sketch_estimate(F.hll_union_agg("statistics")).alias(
                "statistics_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("tables")).alias("tables_estimate"),
        )
        .drop("period")
    )
