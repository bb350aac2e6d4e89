"""Helpers for keying rows by content hash and joining results back, independent of IDs and other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, to_column

# Intended for Spark regexes, where whitespace means only the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(null_to_empty(text))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def has_words(text: ColumnOrName) -> Column:
    """Return whether the text contains anything other than ASCII whitespace (false for null)."""
    return null_to_empty(text).rlike(WORD_PATTERN)


def content_hash(data: ColumnOrName) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def join_results(
    df: DataFrame,
    key: ColumnOrName,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results``, which must be unique on its ``key`` column, and add columns derived from the match.

    ``build_columns`` receives the matching result as a struct, or null if unmatched. The columns it returns replace
    any with the same name. Each side of the join gets its own shuffle, so AQE can split skewed keys.
    """
    join_key = unique_column_name(df, "key")
    result_col = unique_column_name(df, "found")
    lookup_df = results.select(
        F.col("key").alias(join_key),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = df.withColumn(join_key, to_column(key)).join(lookup_df, join_key, "left")
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        join_key, result_col
    )
