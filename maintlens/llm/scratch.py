"""Intermediate tables materialized in the shared directory to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from maintlens.workspace import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``, which may be a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    # Use positional column names because Parquet rejects names that are duplicated or differ only in case.
    renamed_df = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    with _shuffle_cleanup_enabled(df.sparkSession):
        renamed_df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return (
        df.sparkSession.read.schema(renamed_df.schema).parquet(path).toDF(*df.columns)
    )


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in the shared directory, retaining the files so lazy results can read them later."""
    return _materialize(df, new_scratch_path(df.sparkSession, purpose))


class Scratch:
    """Temporary directory for one operator call's staging tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, scratch_dir = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(scratch_dir, True)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a staging table. Any row numbers generated upstream are stable afterwards."""
        self._tables += 1
        return _materialize(df, f"{self._folder}/{self._tables}")
