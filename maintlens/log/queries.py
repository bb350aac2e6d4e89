"""Entry points for log reports and jobs. Jobs write to ``output_dir``, which defaults to a scratch path."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from maintlens.log import ingest, orphans, remainders, runs, updates
from maintlens.log.parsed import open_log
from maintlens.operators.groups import union_all
from maintlens.sources.store import AppendTable
from maintlens.sources.tables import (
    DEFAULT_AS_OF,
    declared_schema,
    read_validated,
    read_table,
    table_path,
)
from maintlens.workspace import new_scratch_path


def command_log_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int = 30,
) -> DataFrame:
    """Validate the log, publish the typed and quarantine tables, and return a report covering every input row."""
    log = read_validated(spark, table_path(data_dir, "command_log"), "command_log")
    return ingest.load_log(
        log, output_dir or new_scratch_path(spark, "typed-log"), as_of, days_back
    )


def orphan_run_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
    passes: int = 2,
) -> DataFrame:
    """Close orphaned runs in a stored copy of the log. A second pass confirms that none remain."""
    log_table = AppendTable(
        spark,
        output_dir or new_scratch_path(spark, "log-copy"),
        declared_schema("command_log"),
    )
    log_table.append_unseen(read_table(spark, data_dir, "command_log"), ["log_id"])
    return union_all(
        orphans.close_orphans(log_table, as_of, hours) for _ in range(max(1, passes))
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every START marker with the status of its run: completed or killed."""
    return runs.run_history(read_table(spark, data_dir, "command_log"))


def denied_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs denied because the lock was held, with the lock holder and the blocking run."""
    log = read_table(spark, data_dir, "command_log")
    return runs.denied_runs(log, runs.assemble_runs(log))


def update_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fact table of statistics updates."""
    log = open_log(spark, data_dir)
    return updates.update_facts(log.runs, log.updates)


def remaining_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics that each run left unprocessed, with their queue positions."""
    return remainders.queued_statistics(open_log(spark, data_dir).remainders)
