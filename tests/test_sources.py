from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maintlens import workspace
from maintlens.sources.store import AppendTable, KeyedTable, Publication
from maintlens.sources.tables import SchemaError, enforce_schema
from maintlens.workspace import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    stage,
    stage_partitioned,
)
from tests.builders import frame
from tests.support import values

SCHEMA = "id int, amount bigint, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def add_up(rows):
    return rows.groupBy("id").agg(
        F.sum("amount").alias("amount"), F.max("day").alias("day")
    )


def test_enforce_schema_reports_missing_columns_and_type_mismatches(spark):
    servers_df = frame(spark, "fleet_servers", [])
    assert (
        enforce_schema(
            servers_df.withColumn("extra", F.lit(1)), "fleet_servers"
        ).columns
        == servers_df.columns
    )
    with pytest.raises(
        SchemaError, match="server is missing.*engine_version is string, expected int"
    ):
        enforce_schema(
            servers_df.drop("server").withColumn("engine_version", F.lit("16")),
            "fleet_servers",
        )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    df = materialize(spark.range(3))
    assert any(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert df.count() == 3


@pytest.mark.parametrize(
    "rows", [[], [(1, True), (1, True), (2, False), (3, None), (4, True)]]
)
def test_stage_partitioned_preserves_rows_and_session_config(spark, monkeypatch, rows):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_configs = []

    def stage_spy(df, *args):
        observed_configs.append(
            (int(df.sparkSession.conf.get(config_key)) > 0, spark.conf.get(config_key))
        )
        return stage(df, *args)

    monkeypatch.setattr(workspace, "stage", stage_spy)
    staged_df = stage_partitioned(
        frame(spark, "id int, flag boolean", rows).coalesce(1), "parts", ["flag"]
    )
    assert values(staged_df, "id", "flag") == rows
    assert len(staged_df.inputFiles()) == len({flag for _, flag in rows})
    assert observed_configs == [(True, "0")]
    assert (
        staged_df.sparkSession is spark and spark.active().conf.get(config_key) == "0"
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    publication = Publication(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        publication.current()
    publication.publish({"numbers": spark.range(1)})
    publication.publish({"numbers": spark.range(2)})
    with pytest.raises(ZeroDivisionError), publication.new_edition() as version_dir:
        spark.range(3).write.parquet(f"{version_dir}/numbers")
        raise ZeroDivisionError
    assert values(publication.read("numbers"), "id") == [0, 1]


def test_append_unseen_skips_existing_keys(spark, tmp_path):
    table = AppendTable(spark, tmp_path, StructType.fromDDL(SCHEMA), "day")
    assert table.read().count() == 0
    table.append_unseen(frame(spark, SCHEMA, []), ["id"])
    table.append_unseen(
        frame(spark, SCHEMA, [(1, 10, MONDAY), (2, 20, TUESDAY)]), ["id"]
    )
    appended_df = table.append_unseen(
        frame(spark, SCHEMA, [(2, 99, TUESDAY), (3, 30, TUESDAY)]), ["id"]
    )
    assert values(appended_df, "id") == [3]
    assert values(table.read(), "id", "amount") == [(1, 10), (2, 20), (3, 30)]
    assert values(
        table.read_partitions(frame(spark, "day date", [(MONDAY,)])), "id"
    ) == [1]


def test_read_ignores_uncommitted_files(spark, tmp_path):
    table = AppendTable(spark, tmp_path, StructType.fromDDL(SCHEMA))
    frame(spark, SCHEMA, [(9, 90, MONDAY)]).write.parquet(
        f"{tmp_path}/commit=000000001-part-0-crashed"
    )
    table.append(frame(spark, SCHEMA, [(1, 10, MONDAY)]))
    assert values(table.read(), "id") == [1]


def test_upserts_keep_one_current_row_per_key_through_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, StructType.fromDDL(SCHEMA), ["id"], compact_after=3
    )
    expected = {}
    for step in range(6):
        rows = {step % 3: step, 10 + step: None}
        table.upsert(frame(spark, SCHEMA, rows.items()))
        expected |= rows
        assert values(table.read(), "id", "amount") == sorted(expected.items())
    assert len(table.commits()) <= 3


def test_incremental_aggregation_counts_each_appended_row_once(spark, tmp_path):
    schema = StructType.fromDDL(SCHEMA)
    source_table = AppendTable(spark, tmp_path / "ledger", schema)
    for amounts in ([1], [10, 100], []):
        for amount in amounts:
            source_table.append(frame(spark, SCHEMA, [(1, amount, MONDAY)]))
        totals_table = KeyedTable(
            spark, tmp_path / "totals", schema, ["id"], compact_after=1
        )
        totals_table.catch_up(source_table, lambda rows: rows, add_up)
    assert values(totals_table.read(), "id", "amount") == [(1, 111)]


def test_batch_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, StructType.fromDDL(SCHEMA), ["id"], "day", compact_after=2
    )
    table.upsert(
        frame(spark, SCHEMA, [(1, 10, MONDAY), (2, 20, TUESDAY), (3, 30, None)])
    )
    for amount in range(4):
        batch_df = frame(spark, SCHEMA, [(2, amount, TUESDAY)])
        table.upsert(batch_df)
        matched_df = table.lookup(batch_df)
        assert values(matched_df, "amount") == [amount]
        assert 1 <= len(matched_df.inputFiles()) <= 2 and all(
            f"day={TUESDAY}" in file for file in matched_df.inputFiles()
        )
    assert len(list(tmp_path.glob(f"*/day={MONDAY}"))) == 1
    assert values(table.read(), "id", "amount") == [(1, 10), (2, 3), (3, 30)]
    assert values(table.lookup(frame(spark, SCHEMA, [(3, 0, None)])), "amount") == [30]
