"""Shared scratch storage and helpers for materializing intermediate results.

Everything is written under ``spark.checkpoint.dir``, which all executors can access, so intermediate
results survive executor loss.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

# A ``stage_partitioned`` task falls back to a sort-based write only once this many files are open.
_MAX_OPEN_FILES = 16

# Each open file buffers a row group, so split Parquet's default row group size across them.
_ROW_GROUP_BYTES = 128 * 1024**2 // _MAX_OPEN_FILES

T = TypeVar("T")

_setup_lock = Lock()


@cache
def _get_local_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="maintlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            checkpoint_dir = _get_local_dir()
        if (
            not current_dir
            or urlsplit(checkpoint_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint. All columns are stored, so select the required ones first."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, purpose: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, enabling column pruning and predicate pushdown."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_partitioned(
    rows: DataFrame, purpose: str, partition_by: list[str]
) -> DataFrame:
    """Stage ``rows`` partitioned by low-cardinality columns, enabling partition pruning on read.

    Tasks use concurrent output writers instead of sorting by the partition columns. Spark only exposes this as a
    session setting, so the write runs in a cloned session to avoid affecting writes from other threads.
    """
    spark = rows.sparkSession
    write_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)
    write_session.conf.set("parquet.block.size", _ROW_GROUP_BYTES)
    return _bind_to_session(
        spark, stage(_bind_to_session(write_session, rows), purpose, partition_by)
    )


def _bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    dataset = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )


def shared(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that lazily stages ``build()`` once. Concurrent callers block until it is ready."""
    lock = Lock()
    stage_once = cache(lambda: stage(build(), "shared"))

    def get() -> DataFrame:
        with lock:
            return stage_once()

    return get


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that short jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
