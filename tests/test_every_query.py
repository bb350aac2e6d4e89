"""Invariants that every report and job must satisfy."""

import re

import pytest

from maintlens.diagnostics import queries as diagnostics
from maintlens.registry import all_queries
from maintlens.sources.schemas import SCHEMAS
from tests.builders import append_table_file
from tests.support import physical_plan, side_by_side

QUERIES = all_queries()

# A single-partition shuffle is allowed only for a partial aggregate with no grouping keys (one row per task).
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Exchange SinglePartition.*\n(?!.*Aggregate\(keys=\[\])"
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_table_file(data_dir, table, [])
    return str(data_dir)


def assert_scalable_plan(df):
    assert not UNSCALABLE_PLAN_PATTERN.findall(physical_plan(df))
    return df


@pytest.fixture(scope="module")
def runs_on_empty_tables(request, spark, empty_dir):
    """Run each query on empty tables, checking the plans of its result and of every checkpoint and write."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    writer = df_class.write.fget

    def check_query(name):
        assert assert_scalable_plan(QUERIES[name](spark, empty_dir)).collect() == []

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: writer(assert_scalable_plan(df)))
        )
        with side_by_side(request, check_query) as futures:
            yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_and_plans_are_scalable(runs_on_empty_tables, name):
    runs_on_empty_tables[name].result()


def test_unused_xml_column_is_pruned_and_filter_is_pushed_down(spark, sample_dir):
    plan = physical_plan(diagnostics.failing_statistics(spark, sample_dir))
    assert "extended_info" not in plan
    assert "EqualTo(command_type,UPDATE_STATISTICS)" in plan


def test_xml_is_validated_once_and_only_used_fields_are_extracted(spark, sample_dir):
    plan = physical_plan(diagnostics.heap_time_share(spark, sample_dir))
    assert plan.count("from_xml(") == 1
    assert "<IsHeap" in plan and "<RunLabel" not in plan
