"""Null-safe predicates and arithmetic. Nulls are never implicitly treated as zero."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(to_column(part) * 100.0, total)


def int_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", to_column(dividend), F.lit(divisor))


def rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two integers using decimal arithmetic and round half up. Returns null if the divisor is 0."""
    return F.round(
        F.try_divide(dividend.cast("decimal(20,0)"), divisor.cast("decimal(17,0)"))
    ).cast("int")


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to an inclusive range, preserving nulls."""
    return F.when(
        value.isNotNull(),
        F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound)),
    )


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching the condition, returning 0 if there are none."""
    return or_zero(F.sum(F.when(to_column(condition), to_column(value))))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def first_matching_label(
    conditions: dict[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(default)
    )


def lookup(key: ColumnOrName, mapping: dict) -> Column:
    """Return the literal or column mapped to the key, or null if the key is not found."""
    if any(isinstance(value, Column) for value in mapping.values()):
        return F.coalesce(
            *[
                F.when(to_column(key) == map_key, value)
                for map_key, value in mapping.items()
            ]
        )
    return F.try_element_at(_constant_map(tuple(mapping.items())), key)


@cache
def _constant_map(entries: tuple[tuple, ...]) -> Column:
    return F.create_map(*[F.lit(item) for entry in entries for item in entry])
