"""Helpers for comparing results."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

# Disable partition coalescing and automatic broadcast joins so that small inputs behave like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` in a thread pool for each selected test in the module that uses the calling fixture.

    Each test's ``name`` parameter is passed to ``check`` and keys the yielded futures. A single query on small
    data uses few cores, so running several concurrently speeds up the suite considerably.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [
        test.callspec.params["name"]
        for test in dependent_tests
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column. Nulls sort last."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ]
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping ``key`` to a tuple of ``columns`` (a scalar for a single column). Keys must be unique."""
    rows = values(df, key, *columns)
    rows_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the rows match on the expected columns, ignoring only row order and floating-point rounding."""
    actual_rows = _sorted_rows(actual.select(*expected.column_names).toArrow())
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, left, right)
        ), f"{expected.column_names}: found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def plans_written(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or checkpointed within the block."""
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    writer = df_class.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        patch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
        patch.setattr(df_class, "write", property(lambda df: writer(record_plan(df))))
        yield plans


def find_scratch_scans(plans: list[str], table_prefix: str) -> list[tuple[str, str]]:
    """Return the partition filters and read schema of each matching scratch table scan in ``plans``."""
    pattern = rf"FileScan .*/{table_prefix}-[0-9a-f]{{32}}\], PartitionFilters: \[(.*?)\], .*ReadSchema: (.*)"
    return re.findall(pattern, "\n".join(plans))


def physical_plan(df: DataFrame) -> str:
    """Return the plan that ``explain`` prints: the final plan if ``df`` has been collected, else the initial one."""
    return df._jdf.queryExecution().executedPlan().toString()
