"""Key columns that identify runs, tables and statistics.

Object names are case-insensitive, so they are lowercased once, when a table is read.
Table and statistic keys always include the schema, so same-named tables in different schemas never collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_KEY = ["server", "run_label"]
DATABASE_KEY = ["server", "database_name"]
TABLE = [*DATABASE_KEY, "schema_name", "object_name"]
STATISTIC_KEY = [*TABLE, "statistics_name"]

TABLE_NAME_COLUMNS = TABLE[1:]
STATISTIC_NAME_COLUMNS = STATISTIC_KEY[1:]


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lowercase any ``STATISTIC_NAME_COLUMNS`` present in the DataFrame."""
    input_columns = set(df.columns)
    return df.withColumns(
        {
            name: F.lower(name)
            for name in STATISTIC_NAME_COLUMNS
            if name in input_columns
        }
    )


def schema_and_object() -> Column:
    """Return ``schema.object`` for matching against table patterns, or null if either name is null."""
    return F.concat("schema_name", F.lit("."), "object_name")


def name_sort_order(columns: list[str]) -> list[Column]:
    """Return tie-breaking sort expressions for tables or statistics: each name column ascending, nulls last."""
    return [F.asc_nulls_last(name) for name in columns]
