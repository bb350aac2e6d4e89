"""Atomic writes of job outputs to any file system that Spark can write to.

Each write goes to a new directory and is committed by creating an empty marker file in ``_commits``.
Readers never see partial writes from a failed job, a table can be rewritten from its own rows,
and files are never deleted or overwritten. Each path supports only one writer at a time.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from maintlens.operators.groups import first_per_group
from maintlens.workspace import run_concurrently, materialize

_logger = logging.getLogger(__name__)

# Spark's placeholder for null values in partition paths.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_tables(
    spark: SparkSession,
    output_dir: str,
    tables: Mapping[str, DataFrame],
    partition_by: str | None = None,
) -> dict[str, DataFrame]:
    """Write Parquet tables concurrently to a new directory and return DataFrames backed by the written files."""

    def write_and_read_back(path: str, df: DataFrame) -> DataFrame:
        _save(df, path, partition_by)
        stored_df = spark.read.schema(df.schema).parquet(path)
        if partition_by and not stored_df.inputFiles():
            # An empty partitioned write produces no data files. Add an empty one so readers can infer the schema.
            stored_df.write.parquet(path, mode="append")
        return stored_df

    write_tasks = [
        partial(write_and_read_back, f"{output_dir}/{name}", df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def _save(df: DataFrame, path: str, partition_by: str | None) -> None:
    # Rebalance to avoid small files while still letting AQE split large partitions across tasks.
    (df.hint("rebalance", partition_by) if partition_by else df).write.parquet(
        path, partitionBy=partition_by
    )


class Commit(NamedTuple):
    """Metadata for a completed write.

    A ``part`` commit adds to earlier commits, a ``full`` commit supersedes them, and a ``compact`` commit
    supersedes them only in the partitions it contains.
    """

    number: int
    kind: str
    source_version: int
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "Commit":
        number, kind, source_version, attempt = name.split("-")
        return cls(int(number), kind, int(source_version), attempt)

    @property
    def name(self) -> str:
        return f"{self.number:09d}-{self.kind}-{self.source_version}-{self.attempt}"


class _CommitLog:
    """A log of the committed writes under a path."""

    _FOLDER_PREFIX = "commit="

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._markers = self._hadoop_path(f"{self.path}/_commits")
        self._files = self._markers.getFileSystem(spark._jsc.hadoopConfiguration())

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first, starting from the latest full commit if there is one."""
        if not self._files.exists(self._markers):
            return []
        all_commits = sorted(
            Commit.parse(file.getPath().getName())
            for file in self._files.listStatus(self._markers)
        )
        base_version = max(
            (commit.number for commit in all_commits if commit.kind == "full"),
            default=0,
        )
        return [commit for commit in all_commits if commit.number >= base_version]

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self.commits()), default=0)

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{self._FOLDER_PREFIX}{commit.name}"

    @contextmanager
    def _committing(self, kind: str, source_version: int = 0) -> Iterator[str]:
        commit = Commit(self.version() + 1, kind, source_version, uuid.uuid4().hex[:8])
        yield self._folder(commit)
        self._files.create(self._hadoop_path(self._markers, commit.name), False).close()
        _logger.info("Committed %s", self._folder(commit))


class Publication(_CommitLog):
    """A versioned set of reports that each job run replaces atomically."""

    _FOLDER_PREFIX = "edition-"

    @contextmanager
    def new_edition(self) -> Iterator[str]:
        """Yield a new output directory and commit it as the current version if the block succeeds."""
        with self._committing("full") as output_dir:
            yield output_dir

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish the tables as a new version and return DataFrames backed by the written Parquet files."""
        with self.new_edition() as output_dir:
            return write_tables(self.spark, output_dir, tables)

    def current(self) -> str:
        """Return the directory of the current version."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been published to {self.path}.")
        return self._folder(commits[-1])

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table from the current version."""
        return self.spark.read.parquet(f"{self.current()}/{table}")


class _ParquetTable(_CommitLog):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = partition_by

    def _shaped(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        input_columns = set(df.columns)
        exprs = [
            name if name in input_columns else "NULL" for name in self.schema.names
        ]
        return df.selectExpr(
            *[
                f"{expr}::{field.dataType.simpleString()} AS {field.name}"
                for expr, field in zip(exprs, self.schema)
            ]
        )

    def _write(self, df: DataFrame, kind: str, source_version: int = 0) -> None:
        with self._committing(kind, source_version) as output_dir:
            _save(self._shaped(df), output_dir, self.partition_by)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField("commit", StringType())])
        )
        paths = list(paths)
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )

    def _partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the distinct partition values in ``df`` as strings, or None if the table is unpartitioned."""
        if not self.partition_by:
            return None
        partition_value = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
        )
        return {row[0] for row in df.select(partition_value).distinct().collect()}

    def _layers(self, partitions: set[str] | None = None) -> dict[str, list[str]]:
        """Map each partition to its active data directories, oldest first, optionally limited to ``partitions``."""
        commits = {
            self._FOLDER_PREFIX + commit.name: commit for commit in self.commits()
        }
        if not self.partition_by:
            return (
                {"": [self._folder(commit) for commit in commits.values()]}
                if commits
                else {}
            )
        if not commits or partitions == set():
            return {}
        partition_glob = "*" if partitions is None else f"{{{','.join(partitions)}}}"
        pattern = self._hadoop_path(
            f"{self.path}/{self._FOLDER_PREFIX}*/{self.partition_by}={partition_glob}"
        )
        paths_by_partition = defaultdict(list)
        for *_, name, part in sorted(
            item.getPath().toString().split("/")
            for item in self._files.globStatus(pattern)
        ):
            if name in commits:
                paths = paths_by_partition[part.partition("=")[2]]
                if commits[name].kind == "compact":
                    paths.clear()
                paths.append(f"{self.path}/{name}/{part}")
        return paths_by_partition


class AppendTable(_ParquetTable):
    """An append-only Parquet table. Reads return an empty DataFrame until the first append."""

    def read(self, after_version: int = 0) -> DataFrame:
        """Read the rows appended after ``after_version``, or all rows by default."""
        commits = [commit for commit in self.commits() if commit.number > after_version]
        return self._scan(map(self._folder, commits)).select(*self.schema.names)

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions present in ``partitions_df`` without opening files in other partitions."""
        return self._scan(
            chain(*self._layers(self._partitions_of(partitions_df)).values())
        ).select(*self.schema.names)

    def append(self, df: DataFrame) -> DataFrame:
        """Append the rows and return a DataFrame backed by the newly written files."""
        previous_version = self.version()
        self._write(df, "part")
        return self.read(after_version=previous_version)

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only rows whose keys are not already stored, making redelivery idempotent.

        Rows with the same key must belong to the same partition, since only the partitions in ``df`` are checked.
        """
        if not self.version():
            return self.append(df)
        if self.partition_by:
            df = materialize(df)
        return self.append(df.join(self.read_partitions(df), list(keys), "left_anti"))


class KeyedTable(_ParquetTable):
    """A merge-on-read Parquet table with one current row per key. Keys must be non-null.

    Upserts write only changed rows, and reads return the latest row per key. A partition is compacted after
    ``compact_after`` upserts. The partition value must be an integer or a date determined by the row's key,
    so that a batch reads and rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str | None = None,
        compact_after: int = 32,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._current(self._layers().values())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``keys_df``, which must also include any partition column."""
        versions = self._scan(
            chain(*self._layers(self._partitions_of(keys_df)).values())
        )
        versions = versions.join(
            keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        return self._newest(versions).select(*self.schema.names)

    def upsert(self, df: DataFrame, source_version: int = 0) -> None:
        """Insert or replace rows by key, compacting partitions as needed. Keys in ``df`` must be unique."""
        self._write(df, "part", source_version)
        if len(self.commits()) <= self.compact_after:
            return
        partition_paths = self._layers().values()
        if to_compact := [
            paths for paths in partition_paths if len(paths) > self.compact_after
        ]:
            self._write(
                self._current(to_compact),
                "full" if len(to_compact) == len(partition_paths) else "compact",
                self._source_version(),
            )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        source_version: int = 0,
    ) -> None:
        """Use ``combine`` to merge incoming rows with stored rows that have the same keys, then upsert the result."""
        merged_df = combine(self._shaped(df))
        if self.version():
            merged_df = materialize(merged_df)
            merged_df = combine(merged_df.unionByName(self.lookup(merged_df)))
        self.upsert(merged_df, source_version)

    def catch_up(
        self,
        source: AppendTable,
        transform: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Incrementally load the rows appended to ``source`` since the last call, exactly once.

        The output of ``transform`` is merged using ``combine`` if given, and upserted directly otherwise.
        The last processed source version is recorded in the commit, so totals remain correct after a restart.
        """
        processed_version = self._source_version()
        latest_version = source.version()
        if latest_version <= processed_version:
            return
        df = transform(source.read(after_version=processed_version))
        if combine:
            self.merge(df, combine, latest_version)
        else:
            self.upsert(df, latest_version)

    def _current(self, partition_paths: Collection[list[str]]) -> DataFrame:
        changed_partitions = [paths for paths in partition_paths if len(paths) > 1]
        df = self._scan(paths[0] for paths in partition_paths if len(paths) == 1)
        if changed_partitions:
            changes = self._scan(chain(*(paths[1:] for paths in changed_partitions)))
            unchanged = self._scan(paths[0] for paths in changed_partitions).join(
                changes, self.keys, "left_anti"
            )
            df = df.unionByName(unchanged).unionByName(self._newest(changes))
        return df.select(*self.schema.names)

    def _source_version(self) -> int:
        return max((commit.source_version for commit in self.commits()), default=0)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_group(versions, self.keys, [F.desc("commit")])
