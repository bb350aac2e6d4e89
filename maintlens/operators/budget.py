"""Exact first-fit selection under a budget, for ordered groups of any size.

Items are visited in order and selected if their cost fits the remaining budget, so a cheaper item may still fit
after a more expensive one is skipped. This is sequential and can't be expressed as a running total. Small groups
are processed with a single fold. Large groups are first reduced by parallel rounds, each of which at least halves
the remaining budget, so a one-day budget in milliseconds needs at most 27 rounds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import is_true
from maintlens.operators.groups import union_all
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import POSITION_COLUMN, OrderedGroups, preceding_sum
from maintlens.workspace import materialize

# Maximum number of items per group that a single task holds in memory.
FOLD_LIMIT = 20_000


def first_fit(
    groups: OrderedGroups, cost: str, budget: str, fold_limit: int = FOLD_LIMIT
) -> OrderedGroups:
    """Flag the selected items as ``fits``. Costs must be non-negative integers; a null budget is unlimited."""
    keys = list(groups.keys)
    is_candidate = F.col(cost).between(1, F.col(budget))
    pending = groups.rows.filter(is_candidate).select(
        *keys,
        POSITION_COLUMN,
        F.col(cost).alias("_cost"),
        F.col(budget).cast("bigint").alias("_left"),
    )
    small_group_dfs, selected_dfs = [], []
    while True:
        large_groups = (
            pending.groupBy(*keys).count().filter(F.col("count") > fold_limit)
        )
        if large_groups.isEmpty():
            break
        small_group_dfs.append(skew_join(pending, large_groups, keys, "left_anti"))
        selected, pending = _run_halving_round(
            groups.having_rows(skew_join(pending, large_groups, keys, "left_semi"))
        )
        selected_dfs.append(selected)
    selected_dfs.append(
        _first_fit_sequential(union_all([*small_group_dfs, pending]), keys)
    )

    flagged = groups.rows.join(
        union_all(selected_dfs).withColumn("fits", F.lit(True)), POSITION_COLUMN, "left"
    )
    always_fits = F.col(budget).isNull() | ((F.col(cost) == 0) & (F.col(budget) >= 0))
    return groups.having_rows(
        flagged.withColumn("fits", is_true(always_fits | F.col("fits")))
    )


def _run_halving_round(groups: OrderedGroups) -> tuple[DataFrame, DataFrame]:
    """Process each group up to its cutoff; return the selected positions and the items still pending.

    An item is cheap if it costs at most half of the round's budget. Cheap items are selected and expensive ones
    skipped until the cutoff, where a cheap one no longer fits or an expensive one does. Less than half then remains.
    """
    keys = list(groups.keys)
    cost = F.col("_cost")
    budget = F.col("_left")
    position = F.col(POSITION_COLUMN)
    is_cheap = cost <= budget - cost
    items = materialize(groups.scan(_used=preceding_sum(F.when(is_cheap, cost))).rows)

    remaining = budget - F.col("_used")
    fits = cost <= remaining
    cutoffs = (
        items.filter(is_cheap != fits)
        .groupBy(*keys)
        .agg(
            F.min(position).alias("_turn"),
            F.min_by(
                F.when(fits, remaining - cost).otherwise(remaining), position
            ).alias("_left_after"),
        )
    )
    items = skew_join(items, cutoffs, keys, "left")
    is_after_cutoff = is_true(position > F.col("_turn"))
    pending = items.filter(is_after_cutoff & (cost <= F.col("_left_after")))
    return (
        items.filter(~is_after_cutoff & fits).select(POSITION_COLUMN),
        materialize(
            pending.select(
                *keys, POSITION_COLUMN, "_cost", F.col("_left_after").alias("_left")
            )
        ),
    )


def _first_fit_sequential(pending: DataFrame, keys: list[str]) -> DataFrame:
    """Return the positions selected by sequential first-fit. Each group must be small enough for one task."""

    def select_if_fits(acc: Column, item: Column) -> Column:
        fits = item["_cost"] <= acc["left"]
        return F.struct(
            (acc["left"] - F.when(fits, item["_cost"]).otherwise(0)).alias("left"),
            F.concat(acc["marks"], F.when(fits, "y").otherwise("n")).alias("marks"),
        )

    grouped = pending.groupBy(*keys, "_left").agg(
        F.sort_array(F.collect_list(F.struct(POSITION_COLUMN, "_cost"))).alias("item")
    )
    initial_state = F.struct(F.col("_left").alias("left"), F.lit("").alias("marks"))
    flags = F.split(
        F.aggregate("item", initial_state, select_if_fits)["marks"], ""
    ).alias("mark")
    flagged = grouped.select(F.inline(F.arrays_zip("item", flags)))
    return flagged.filter(F.col("mark") == "y").select(
        F.col("item")[POSITION_COLUMN].alias(POSITION_COLUMN)
    )
