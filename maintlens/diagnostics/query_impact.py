"""Query cost trends and workload concentration, based on the query metrics logged with each update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import first_matching_label, percent, sum_if
from maintlens.log.updates import UPDATE_ORDER, update_order
from maintlens.names import RUN_KEY, STATISTIC_KEY, STATISTIC_NAME_COLUMNS
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import (
    group_size,
    group_sum,
    row_number,
    scan,
    preceding_sum,
)
from maintlens.workspace import stage

# Baselines below which a relative change is noise.
CPU_FLOOR_MS = 100
CPU_PER_EXECUTION_FLOOR_MS = 0.1
GRANT_FLOOR_KB = 1024
TEMPDB_FLOOR_PAGES = 128

MAX_CHANGE_PCT = 1000.0
STABLE_BAND_PCT = 5

MEASURES = ["cpu_ms", "executions", "memory_grant_kb", "tempdb_pages"]


def _get_observations(runs: DataFrame, updates: DataFrame) -> DataFrame:
    scored_updates = updates.filter("scored AND succeeded").select(
        *STATISTIC_KEY, "run_label", *UPDATE_ORDER, *MEASURES
    )
    return skew_join(scored_updates, runs.select(*RUN_KEY), RUN_KEY, "left_semi")


def _change_pct(first: Column, last: Column, min_baseline: float) -> Column:
    return F.when(
        (first >= min_baseline) & last.isNotNull(),
        F.least(percent(last - first, first), F.lit(MAX_CHANGE_PCT)),
    )


def _classify_trend(change_pct: Column) -> Column:
    return first_matching_label(
        {
            "IMPROVING": change_pct < -STABLE_BAND_PCT,
            "DEGRADING": change_pct > STABLE_BAND_PCT,
            "STABLE": change_pct.isNotNull(),
        }
    )


def _compare_first_and_last(observations: DataFrame) -> DataFrame:
    observation = F.struct(*UPDATE_ORDER, *MEASURES)
    first_and_last = observations.groupBy(*STATISTIC_KEY).agg(
        F.count_distinct("run_label").alias("runs"),
        F.min(observation).alias("first"),
        F.max(observation).alias("last"),
    )

    def compute_change_pct(measure: str, min_baseline: float) -> Column:
        return _change_pct(
            F.col(f"first.{measure}"), F.col(f"last.{measure}"), min_baseline
        )

    cpu_per_execution = [
        F.try_divide(f"{struct_name}.cpu_ms", f"{struct_name}.executions")
        for struct_name in ("first", "last")
    ]
    return first_and_last.filter(F.col("runs") >= 2).select(
        *STATISTIC_KEY,
        "runs",
        F.col("first.cpu_ms").alias("first_cpu_ms"),
        F.col("last.cpu_ms").alias("last_cpu_ms"),
        compute_change_pct("cpu_ms", CPU_FLOOR_MS).alias("cpu_change_pct"),
        _change_pct(*cpu_per_execution, CPU_PER_EXECUTION_FLOOR_MS).alias(
            "per_execution_change_pct"
        ),
        compute_change_pct("memory_grant_kb", GRANT_FLOOR_KB).alias("grant_change_pct"),
        compute_change_pct("tempdb_pages", TEMPDB_FLOOR_PAGES).alias(
            "tempdb_change_pct"
        ),
        _classify_trend(compute_change_pct("cpu_ms", CPU_FLOOR_MS)).alias("cpu_trend"),
    )


def cpu_correlation(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the query cost change from first to latest update for each statistic seen in at least two runs."""
    return _compare_first_and_last(_get_observations(runs, updates))


def cpu_trend_status(
    servers: DataFrame, runs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Report each server's query CPU trend, or the reason it is unavailable.

    If a majority of statistics improve or degrade, that sets the trend, even if the median change is small.
    """
    observations = stage(_get_observations(runs, updates), "updates")
    cpu_runs = observations.groupBy("server").agg(
        F.count_distinct("run_label").alias("cpu_runs")
    )
    changes = _compare_first_and_last(observations).filter(
        F.col("cpu_change_pct").isNotNull()
    )
    ranked = scan(
        changes.select(
            "server",
            "cpu_change_pct",
            "cpu_trend",
            F.xxhash64(*STATISTIC_NAME_COLUMNS).alias("spread"),
        ),
        ["server"],
        ["cpu_change_pct", "spread"],
        place=row_number(),
        size=group_size(),
    )
    is_median_row = F.abs(2 * F.col("place") - F.col("size") - 1) <= 1
    trend_summary = ranked.groupBy("server").agg(
        F.count("*").alias("tracked_stats"),
        F.count_if(F.col("cpu_trend") == "IMPROVING").alias("improving"),
        F.count_if(F.col("cpu_trend") == "DEGRADING").alias("degrading"),
        F.avg(F.when(is_median_row, F.col("cpu_change_pct"))).alias(
            "median_change_pct"
        ),
    )
    no_tracked_stats = F.col("tracked_stats") == 0
    status = first_matching_label(
        {
            "UNAVAILABLE": F.col("cpu_runs") == 0,
            "INSUFFICIENT_HISTORY": no_tracked_stats,
        },
        "AVAILABLE",
    )
    majority_trend = first_matching_label(
        {
            "[NO DATA]": no_tracked_stats,
            "IMPROVING": 2 * F.col("improving") > F.col("tracked_stats"),
            "DEGRADING": 2 * F.col("degrading") > F.col("tracked_stats"),
        }
    )
    return (
        servers.select("server")
        .join(cpu_runs, "server", "left")
        .join(trend_summary, "server", "left")
        .fillna(0, ["cpu_runs", "tracked_stats", "improving", "degrading"])
        .withColumns(
            {
                "data_status": status,
                "trend": F.coalesce(
                    majority_trend, _classify_trend(F.col("median_change_pct"))
                ),
            }
        )
    )


def workload_concentration(updates: DataFrame) -> DataFrame:
    """Compute the query CPU share of each server's top ten statistics, and how many statistics account for 80%."""
    latest_cpu = (
        updates.filter("scored")
        .groupBy(*STATISTIC_KEY)
        .agg(F.max_by(F.struct("cpu_ms", "log_id"), update_order()).alias("latest"))
        .select("server", "latest.*")
    )
    ranked = scan(
        latest_cpu,
        ["server"],
        [F.desc("cpu_ms"), "log_id"],
        place=row_number(),
        cpu_before=preceding_sum("cpu_ms"),
        server_cpu=group_sum("cpu_ms"),
    )
    return ranked.groupBy("server").agg(
        F.count("*").alias("statistics"),
        F.sum("cpu_ms").alias("total_cpu_ms"),
        percent(sum_if(F.col("place") <= 10, "cpu_ms"), F.sum("cpu_ms")).alias(
            "top10_pct"
        ),
        F.count_if(5 * F.col("cpu_before") < 4 * F.col("server_cpu")).alias(
            "statistics_for_80_pct"
        ),
    )
