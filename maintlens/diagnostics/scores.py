"""Category scores and letter grades derived from metrics, with per-server grade and weight overrides."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import (
    ColumnOrName,
    clamp,
    to_column,
    first_matching_label,
    or_zero,
    rounded_ratio,
)
from maintlens.functions.text import WHITESPACE

# Default weight and dashboard title for each graded category.
WEIGHTS = {"COMPLETION": 30, "RELIABILITY": 25, "SPEED": 20, "WORKLOAD": 25}
TITLES = {
    "COMPLETION": "COMPLETION",
    "RELIABILITY": "RELIABILITY",
    "SPEED": "SPEED",
    "WORKLOAD": "WORKLOAD FOCUS",
}

# Minimum score for each grade.
GRADES = {"A": 90, "B": 75, "C": 55, "D": 40, "F": 0}

# Neutral score used when a metric is null.
UNKNOWN_SCORE = 50

# Mean seconds per update that map to scores of 100 and 0, respectively.
FAST_SECONDS, SLOW_SECONDS = 1.0, 600.0


def category_scores(metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Return a score from 0 to 100 for each category. A score never decreases as its metric improves.

    * COMPLETION is the percentage of discovered work that was completed.
    * RELIABILITY loses two points for each percent of runs that didn't finish.
    * SPEED decreases with the logarithm of the mean seconds per update.
    * WORKLOAD ranges from 50 with no workload data to 100 when all updates have it.
    """
    seconds = clamp(metrics["SPEED"], FAST_SECONDS, SLOW_SECONDS)
    raw_scores = {
        "COMPLETION": metrics["COMPLETION"],
        "RELIABILITY": 100 - 2 * (100 - metrics["RELIABILITY"]),
        "SPEED": 100 - 100 * F.log(SLOW_SECONDS / FAST_SECONDS, seconds / FAST_SECONDS),
        "WORKLOAD": 50 + metrics["WORKLOAD"] / 2,
    }
    return {
        category: F.coalesce(
            F.round(clamp(score, 0, 100)).cast("int"), F.lit(UNKNOWN_SCORE)
        )
        for category, score in raw_scores.items()
    }


def overall_score(
    scores: Mapping[str, Column], weights: Mapping[str, Column | int] = WEIGHTS
) -> Column:
    """Return the weighted mean of the non-null scores, rounded half up."""
    active_weights = {
        name: F.when(scores[name].isNotNull(), weights[name]).cast("bigint")
        for name in WEIGHTS
    }
    return rounded_ratio(
        sum(or_zero(active_weights[name] * scores[name]) for name in WEIGHTS),
        sum(map(or_zero, active_weights.values())),
    )


def letter_grade(score: ColumnOrName) -> Column:
    """Map a score to its letter grade."""
    return first_matching_label(
        {grade: to_column(score) >= min_score for grade, min_score in GRADES.items()}
    )


def _last_valid_entry(settings_col: str, category: str, value_pattern: str) -> Column:
    space = f"[{WHITESPACE}]*"
    entry_pattern = (
        rf"(?:\A|,){space}{category}{space}={space}({value_pattern}){space}(?=,|\z)"
    )
    return F.try_element_at(
        F.regexp_extract_all(F.upper(settings_col), F.lit(entry_pattern), 1), F.lit(-1)
    )


def grading_profiles(servers: DataFrame) -> DataFrame:
    """Parse each server's user-entered ``CATEGORY=VALUE`` lists into ``overrides`` and ``weights`` structs.

    Invalid entries are ignored. If a category is repeated, its last valid entry is used.
    """
    overrides = [
        _last_valid_entry("grade_overrides", name, "[ABCDF]|IGNORE").alias(name)
        for name in WEIGHTS
    ]
    weights = [
        _last_valid_entry("grade_weights", name, "[0-9]{1,9}")
        .cast("bigint")
        .alias(name)
        for name in WEIGHTS
    ]
    return servers.select(
        "server",
        F.struct(*overrides).alias("overrides"),
        F.struct(*weights).alias("weights"),
    )


def apply_grading_profile(graded: DataFrame) -> DataFrame:
    """Regrade rows that contain a grading profile and one struct of score and grade per category.

    Adds ``regraded`` (an array with one element per category), ``overall_score`` and ``overrides_active``.
    A grade override doesn't change the score. Ignored and zero-weight categories are excluded from the mean.
    """
    overrides = {name: F.col(f"overrides.{name}") for name in WEIGHTS}
    custom_weights = {name: F.col(f"weights.{name}") for name in WEIGHTS}
    weighted = graded.withColumns(
        {
            f"weight_{name}": F.when(overrides[name] == "IGNORE", 0).otherwise(
                F.coalesce(custom_weights[name], F.lit(default))
            )
            for name, default in WEIGHTS.items()
        }
    )
    weights = {name: F.col(f"weight_{name}") for name in WEIGHTS}
    scores = {name: F.col(f"{name}.score") for name in WEIGHTS}
    total_weight = sum(weights.values())

    def regrade_category(name: str) -> Column:
        is_ignored = weights[name] == 0
        return F.struct(
            F.lit(name).alias("category"),
            F.when(is_ignored, 0).otherwise(scores[name]).alias("score"),
            F.when(is_ignored, "-")
            .otherwise(F.coalesce(overrides[name], f"{name}.grade"))
            .alias("grade"),
            first_matching_label(
                {"IGNORED": is_ignored, "OVERRIDE": overrides[name].isNotNull()},
                "NORMAL",
            ).alias("state"),
            rounded_ratio(100 * weights[name], total_weight).alias("weight_pct"),
        )

    return weighted.withColumns(
        {
            "regraded": F.array(*map(regrade_category, WEIGHTS)),
            "overall_score": overall_score(scores, weights),
            "overrides_active": F.coalesce(*overrides.values()).isNotNull()
            | F.coalesce(*custom_weights.values()).isNotNull(),
        }
    )
