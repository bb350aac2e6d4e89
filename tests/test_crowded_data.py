"""Repeat the reference SQL comparison on a copy of the sample data perturbed to exercise edge cases.

Servers are merged, timestamps and numbers are truncated to create ties, and values are randomly set to null.
"""

import random
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from maintlens.sources.schemas import SCHEMAS
from tests.builders import append_table_file
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    run_sql,
    settings,
    side_by_side,
)
from tests.test_against_sql import QUERIES, STATEMENTS

NEVER_NULL = re.compile(
    "(log|change|job|stat|plan|runtime|event|buffer|call|sweep)_id|server|command.*|start_.*|operation|job_name|phase"
    "|is_system_database|in_availability_group|auto_created|no_recompute|n_columns|is_forced|executions|run_label"
    "|last_execution_time|failure_count|event_name|event_time|received_at|polled_at|called_at"
)
FULLY_NAMED_TABLES = ("stat_catalog", "query_plans", "forced_plan_snapshots")


def truncate_to_leading_digit(number: int) -> int:
    digits = str(number)
    return number if number < 10 else int(digits[0].ljust(len(digits), "0"))


def perturb_document(text: str, rng: random.Random) -> str:
    def perturb_field(match: re.Match) -> str:
        name, value = match.groups()
        if rng.random() < 0.04:
            return rng.choice(
                [
                    "",
                    f"<{name}/>{match[0]}",
                    f"<{name}>0</{name}>{match[0]}",
                    f"<{name}> {value}\t</{name}>",
                ]
            )
        return f"<{name}>{truncate_to_leading_digit(int(value)) if value.isdigit() else value}</{name}>"

    return re.sub(r"<(\w+)>([^<]*)</\1>", perturb_field, text)


def perturb_table(table: dict, rng: random.Random) -> dict:
    def perturb_cell(value: str | None) -> str | None:
        return rng.choice([value] * 12 + [None, "", value and value.lower()])

    rows = [
        [perturb_cell(value) for value in row][: rng.choice([99] * 9 + [3])]
        for row in table["cells"]
    ]
    return table | {"cells": rows * rng.choice([1, 1, 1, 0, 4])}


def perturb_value(table: str, column: str, value: object, rng: random.Random) -> object:
    nullable = not NEVER_NULL.fullmatch(column) and not (
        table in FULLY_NAMED_TABLES and column.endswith("_name")
    )
    if value is None or (nullable and rng.random() < 0.04):
        return None
    if column == "server":
        return "hub-sql00" if value < "f" else value
    if column == "extended_info":
        return perturb_document(value, rng)
    if column == "result_tables":
        return [perturb_table(result_table, rng) for result_table in value]
    if column == "session_id":
        return value % 2
    if isinstance(value, datetime):
        return value.replace(minute=value.minute // 2 * 2, second=0, microsecond=0)
    if type(value) is int and not column.endswith(("_id", "_key", "_number")):
        return truncate_to_leading_digit(value)
    return value


@pytest.fixture(scope="module")
def crowded_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crowded")
    for table in SCHEMAS:
        rows = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        if table not in ("fleet_servers", "wait_type_map"):
            for row in rows:
                # Seed from the row contents so that redelivered records remain exact duplicates.
                rng = random.Random(repr(row))
                row.update(
                    {
                        column: perturb_value(table, column, value, rng)
                        for column, value in row.items()
                    }
                )
        append_table_file(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, crowded_dir):
    def compare(name):
        assert_same_rows(
            QUERIES[name](spark, crowded_dir), run_sql(crowded_dir, STATEMENTS[name])
        )

    dst_timezone_conf = {"spark.sql.session.timeZone": "America/Los_Angeles"}
    with settings(spark, CLUSTER_LIKE_CONF | dst_timezone_conf), side_by_side(
        request, compare
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_perturbed_data_across_partitions(
    comparisons, name
):
    comparisons[name].result()
