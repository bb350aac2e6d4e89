"""Ridge regression that predicts update duration from table size, for statistics with no history.

Log duration is fitted as a linear function of log-scaled size features, plus a per-server offset for
hardware differences. A single aggregation yields the normal equations. Its inputs are fixed-point
integers, so the sums are exact and the model is deterministic regardless of partitioning.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from maintlens.functions.basics import clamp, or_zero
from maintlens.functions.timing import MAX_DURATION_MS
from maintlens.operators.joins import skew_join

SIZE_COLUMNS = [
    "row_count",
    "page_count",
    "sample_percent",
    "is_heap",
    "modification_counter",
]

FIXED_POINT_SCALE = 1000

# L2 regularization keeps the equations solvable when a feature is constant or there are few examples.
RIDGE_PENALTY = 0.1

# Shrink each server's offset toward zero as if it had this many extra examples with zero residual.
PRIOR_EXAMPLES = 3


def _features() -> dict[str, Column]:
    """Build null-safe features. Missing values become 0, with indicators for page count and sample rate."""
    log_rows = F.ln(F.greatest("row_count", F.lit(1)))
    pages_missing = F.isnull("page_count").cast("int")
    sample_missing = F.isnull("sample_percent").cast("int")
    return {
        "constant": F.lit(1),
        "log_rows": log_rows,
        "log_pages": F.ln(F.greatest("page_count", F.lit(1))),
        "no_pages": pages_missing,
        "log_rows_without_pages": pages_missing * log_rows,
        "log_sample": F.ln(F.greatest("sample_percent", F.lit(1))),
        "no_sample": sample_missing,
        "log_rows_without_sample": sample_missing * log_rows,
        "heap": F.col("is_heap").eqNullSafe(1).cast("int"),
        "log_modifications": F.ln(F.greatest("modification_counter", F.lit(1))),
    }


def _to_fixed_point(value: Column) -> Column:
    return F.rint(value * FIXED_POINT_SCALE).cast("bigint")


def _exact_sums(df: DataFrame, products: list[str]) -> Row:
    """Sum as 64-bit integers within partitions for speed, then as decimals across them to avoid overflow."""
    subtotals = df.groupBy(F.spark_partition_id()).agg(
        *[
            F.expr(f"sum({product}) AS sum_{index}")
            for index, product in enumerate(products)
        ]
    )
    return subtotals.selectExpr(
        *[f"sum(sum_{index}::decimal(28,0))" for index in range(len(products))]
    ).first()


def training_examples(updates: DataFrame) -> DataFrame:
    """Filter to successful updates with a positive duration and row count."""
    return updates.filter(
        F.col("succeeded") & (F.col("duration_ms") > 0) & (F.col("row_count") > 0)
    )


@dataclass(frozen=True)
class DurationModel:
    """Fitted feature weights and a per-server ``offset`` table, both on the log scale."""

    weights: dict[str, float]
    server_offsets: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "DurationModel":
        """Fit the model on rows with ``server``, ``duration_ms`` and ``SIZE_COLUMNS``. The input is read twice."""
        features = _features()
        variables = {**features, "log_duration": F.ln("duration_ms")}
        encoded = examples.select(
            "server",
            *[_to_fixed_point(value).alias(name) for name, value in variables.items()],
        )

        names = list(variables)
        pairs = list(combinations_with_replacement(range(len(names)), 2))
        sums = _exact_sums(encoded, [f"{names[i]} * {names[j]}" for i, j in pairs])
        moments = np.zeros((len(names), len(names)))
        for (i, j), total in zip(pairs, sums):
            moments[i, j] = moments[j, i] = float(total or 0) / FIXED_POINT_SCALE**2
        solution = np.linalg.solve(
            moments[:-1, :-1] + RIDGE_PENALTY * np.eye(len(features)), moments[:-1, -1]
        )
        weights = dict(zip(features, solution.tolist()))

        residual = F.sum("log_duration") - sum(
            F.sum(name) * weight for name, weight in weights.items()
        )
        offset = residual / FIXED_POINT_SCALE / (F.count("*") + PRIOR_EXAMPLES)
        return cls(weights, encoded.groupBy("server").agg(offset.alias("offset")))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_ms``, which is positive and finite even for unknown servers and missing inputs."""
        log_duration = sum(
            feature * self.weights[name] for name, feature in _features().items()
        )
        predicted_ms = clamp(
            F.exp(log_duration + or_zero("offset")), 1.0, float(MAX_DURATION_MS)
        )
        joined = skew_join(df, self.server_offsets, ["server"], "left")
        return joined.withColumn("predicted_ms", predicted_ms).drop("offset")
