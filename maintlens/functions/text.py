"""String helpers for user-entered text: trimming, keywords, delimited lists and wildcard patterns."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, to_column

WHITESPACE = " \t\r\n"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trim(text), F.lit(""))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def normalize_keyword(text: ColumnOrName) -> Column:
    """Trim and uppercase an option value, returning null if it is blank."""
    return F.upper(trim_to_null(text))


def entries(text: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited list into trimmed, non-blank entries. Null or blank input returns an empty array."""
    inner_char = f"[^{re.escape(separator)}]"
    boundary_char = f"[^{re.escape(separator)}{WHITESPACE}]"
    return F.regexp_extract_all(
        or_empty(text), F.lit(f"{boundary_char}(?:{inner_char}*{boundary_char})?"), 0
    )


def parse_lowercase_list(text: ColumnOrName) -> Column:
    """Parse a comma-separated list of names or patterns into distinct lowercase entries."""
    return F.array_distinct(entries(F.lower(text)))


def fits(text: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Match the full text against a LIKE pattern: ``%`` matches zero or more characters, ``_`` exactly one.

    All other characters are literal, including the backslash in an instance name. Matching is case-sensitive,
    so normalize the case of both arguments first.
    """
    return F.like(text, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))


def matches_any(text: ColumnOrName, patterns: ColumnOrName) -> Column:
    """Check whether the text matches any LIKE pattern in an array."""
    return F.exists(patterns, lambda pattern: fits(text, pattern))


def upper_preserving_length(text: ColumnOrName) -> Column:
    """Uppercase the text without changing its length, so the German sharp s does not expand to ``SS``."""
    text = to_column(text)
    upper_chars = F.transform(
        F.split(text, ""),
        lambda char: F.when(F.length(F.upper(char)) == 1, F.upper(char)).otherwise(
            char
        ),
    )
    same_length = F.length(F.upper(text)) == F.length(text)
    return F.when(same_length, F.upper(text)).otherwise(F.array_join(upper_chars, ""))


def format_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name.

    ``{name:1}`` rounds to one decimal place. Nulls are rendered as ``?``.
    """
    parts = []
    for literal, name, decimal_places, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            value = values[name] if name in values else F.col(name)
            formatted = (
                F.format_string(f"%.{decimal_places}f", value.cast("double"))
                if decimal_places
                else value.cast("string")
            )
            parts.append(F.when(value.isNull(), "?").otherwise(formatted))
    return F.concat(*parts)
