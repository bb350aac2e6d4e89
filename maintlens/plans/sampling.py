"""Sample rate selection for statistics updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import clamp, first_matching_label, lookup, int_divide
from maintlens.plans.scope import is_critical

FULL_SCAN = 100

# Percentage and row limits for a reduced sample. The 1% minimum rate takes precedence over the row limit.
REDUCED_PERCENT = 10
REDUCED_ROWS = 10_000_000


def _reduced_rate() -> Column:
    row_limit_percent = int_divide(
        F.lit(100 * REDUCED_ROWS), F.greatest("table_rows", F.lit(1))
    )
    return clamp(row_limit_percent, 1, REDUCED_PERCENT).cast("int")


def with_sample_rates(candidates: DataFrame) -> DataFrame:
    """Add ``is_critical``, the sample ``rate`` and its ``rule``. Requires the ``with_success_metrics`` columns.

    The first matching rule applies: CRITICAL uses the rate for critical tables, ADAPTIVE reduces the rate for
    statistics with a slow past update, and FIRST_TIME_CAP reduces it for a first full scan of a large table.
    Otherwise JOB uses the job's rate, where null means the engine default.
    """
    is_first_full_scan = (F.col("sample_percent") == FULL_SCAN) & F.col(
        "past_updates"
    ).isNull()
    rule = first_matching_label(
        {
            "CRITICAL": F.col("is_critical")
            & F.col("critical_sample_percent").isNotNull(),
            "ADAPTIVE": F.col("longest_ms")
            > F.col("long_running_minutes").cast("bigint") * 60_000,
            "FIRST_TIME_CAP": is_first_full_scan
            & (F.col("table_rows") > F.col("first_time_cap_rows")),
        },
        "JOB",
    )
    rates_by_rule = {
        "CRITICAL": F.col("critical_sample_percent"),
        "ADAPTIVE": _reduced_rate(),
        "FIRST_TIME_CAP": _reduced_rate(),
        "JOB": F.col("sample_percent"),
    }
    return (
        candidates.withColumn("is_critical", is_critical())
        .withColumn("rule", rule)
        .withColumn("rate", lookup("rule", rates_by_rule))
    )


def update_command() -> Column:
    """Build the UPDATE STATISTICS statement for a statistic at its ``rate``, preserving its NORECOMPUTE setting."""
    rate = F.col("rate")
    sample_sql = F.concat(F.lit("SAMPLE "), rate.cast("string"), F.lit(" PERCENT"))
    options = F.concat_ws(
        ", ",
        F.when(rate == FULL_SCAN, "FULLSCAN").otherwise(sample_sql),
        F.when(F.col("no_recompute"), "NORECOMPUTE"),
    )
    statement = F.concat_ws(" WITH ", "target", F.nullif(options, F.lit("")))
    return F.concat(F.lit("UPDATE STATISTICS "), statement, F.lit(";"))
