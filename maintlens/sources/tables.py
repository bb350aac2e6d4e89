"""Batch and streaming readers for input tables with declared schemas."""

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from maintlens.sources.schemas import SCHEMAS

# Default as-of timestamp for reports. Jobs never read the system clock.
DEFAULT_AS_OF = datetime(2025, 4, 1)

BATCH_BYTES = 256 * 1024**3

# By default a file stream silently skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@cache
def declared_schema(table: str) -> StructType:
    """Return the table's declared schema."""
    return StructType.fromDDL(SCHEMAS[table])


def table_path(data_dir: str, table: str) -> str:
    """Return the path to ``<table>.parquet``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns from ``df``. Raise ``SchemaError`` on missing columns or type mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in declared_schema(table)
    }
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if df.columns == list(expected_types) else df.select(*expected_types)


def read_validated(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table from ``path`` and validate it against its declared schema."""
    return enforce_schema(spark.read.parquet(path), table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory using its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from the data directory."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches of ``batch_bytes``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # The file source accepts a single file only as a glob pattern, so wrap the name in braces.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))
