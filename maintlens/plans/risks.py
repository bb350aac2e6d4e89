"""Catalog features that make statistics maintenance costly or its results misleading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import matching_labels
from maintlens.names import DATABASE_KEY, lowercase_names

# Statistics with more columns than this put pressure on memory and tempdb.
WIDE_COLUMN_THRESHOLD = 8


def risk_flags(catalog: DataFrame) -> DataFrame:
    """Count affected statistics and tables per database and risk code, with the largest example by page count."""
    filters_match = F.lower("stat_filter").eqNullSafe(F.lower("index_filter"))
    risk_codes = matching_labels(
        {
            "WIDE_STATS": F.col("n_columns") > WIDE_COLUMN_THRESHOLD,
            "FILTER_MISMATCH": F.col("index_filter").isNotNull() & ~filters_match,
            "COLUMNSTORE_CONTEXT": F.col("has_cci") | F.col("has_ncci"),
            "RLS_DETECTED": F.col("has_row_security"),
            "COMPUTED_COLUMN": F.col("has_computed_column"),
            "STRETCH_SKIPPED": F.col("is_stretched"),
        }
    )
    return (
        lowercase_names(catalog)
        .withColumn("code", F.explode(risk_codes))
        .groupBy(*DATABASE_KEY, "code")
        .agg(
            F.count("*").alias("statistics"),
            F.count_distinct("schema_name", "object_name").alias("table_count"),
            F.max_by("stat_id", F.struct("page_count", -F.col("stat_id"))).alias(
                "example_stat_id"
            ),
        )
    )
