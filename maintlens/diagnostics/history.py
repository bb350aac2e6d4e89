"""Persistent health history, kept beyond the log's retention period."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maintlens.diagnostics.concurrency import with_completion
from maintlens.diagnostics.scores import category_scores, letter_grade, overall_score
from maintlens.functions.basics import is_true, lookup
from maintlens.functions.timing import instant
from maintlens.log.runs import parse_markers, own_completion_pct, runs_from_markers
from maintlens.log.updates import parse_updates, with_update_totals
from maintlens.names import RUN_KEY
from maintlens.operators.joins import skew_join
from maintlens.operators.ordered import previous_non_null, recency, scan
from maintlens.sources.store import AppendTable
from maintlens.workspace import run_concurrently, materialize, stage

HISTORY_SCHEMA = """
    server string, run_label string, captured_at timestamp_ntz, start_time timestamp_ntz, is_killed boolean,
    completion_pct double, coverage_pct double, health_score int, overall_grade string
"""

_UPDATE_COLUMNS = [*RUN_KEY, "logged_at", "failed", "scored", "duration_ms"]


def history_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the history table at ``path``. It is created on the first capture."""
    return AppendTable(spark, path, StructType.fromDDL(HISTORY_SCHEMA))


def score_runs(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Score each run, always using the default weights so that scores stay comparable.

    Completion is scored as in ``run_completion``: a parallel worker isn't penalized for processing only part of
    the queue, and a by-design stop counts as complete. ``completion_pct`` still reports the run's own share.
    """
    completion_override = lookup("basis", {"KILLED": 0.0, "BY_DESIGN": 100.0})
    scores = category_scores(
        {
            "COMPLETION": F.coalesce(completion_override, "completion_pct"),
            "RELIABILITY": F.when(F.col("is_killed"), 0.0).otherwise(100.0),
            "SPEED": F.try_divide("update_ms", "timed_updates") / 1000,
            "WORKLOAD": F.col("coverage_pct"),
        }
    )
    return (
        with_update_totals(with_completion(runs), updates)
        .withColumns({"completion_pct": own_completion_pct(), **scores})
        .withColumn(
            "health_score", overall_score({name: F.col(name) for name in scores})
        )
        .withColumn("overall_grade", letter_grade("health_score"))
    )


def capture_history(
    log: DataFrame, history: AppendTable, *capture_times: datetime
) -> None:
    """Append new runs to the history for each capture time in order, using only rows logged before that time.

    A run is new if it started after its server's latest stored run and its label isn't stored yet.
    The log is parsed once for all capture times.
    """
    filtered_log = log.filter(
        F.col("start_time") < instant(max(capture_times))
    ).withColumn("logged_at", F.col("start_time"))
    parsed_dfs = [
        parse_markers(filtered_log, "logged_at"),
        parse_updates(filtered_log).select(*_UPDATE_COLUMNS),
    ]
    all_markers, all_updates = run_concurrently(
        log.sparkSession, [partial(stage, df, "history") for df in parsed_dfs]
    )

    for capture_time in capture_times:
        before_capture = F.col("logged_at") < instant(capture_time)
        runs = runs_from_markers(all_markers.filter(before_capture))
        new_run_keys = materialize(
            _filter_new_runs(runs.select(*RUN_KEY, "start_time"), history.read())
        )
        if not new_run_keys.isEmpty():
            scored_runs = score_runs(runs, all_updates.filter(before_capture)).join(
                new_run_keys, RUN_KEY, "left_semi"
            )
            history.append(scored_runs.withColumn("captured_at", instant(capture_time)))


def _filter_new_runs(runs: DataFrame, stored_runs: DataFrame) -> DataFrame:
    watermarks = stored_runs.groupBy("server").agg(
        F.max("start_time").alias("watermark")
    )
    with_watermark = skew_join(
        runs.join(stored_runs, RUN_KEY, "left_anti"), watermarks, ["server"], "left"
    )
    return with_watermark.filter(
        ~is_true(F.col("start_time") <= F.col("watermark"))
    ).select(*RUN_KEY)


def run_score_trend(scored_runs: DataFrame) -> DataFrame:
    """Compare each scored or stored run's health score with the server's previous run; ``recency`` 1 is the latest.

    Ties on start time are broken by START log ID, or by run label for the history table, which has no log IDs.
    """
    output_columns = [
        *RUN_KEY,
        "start_time",
        "health_score",
        "overall_grade",
        "completion_pct",
        "coverage_pct",
    ]
    tie_break = F.col(
        "start_log_id" if "start_log_id" in scored_runs.columns else "run_label"
    )
    with_previous_score = scan(
        scored_runs.select(*output_columns, tie_break.alias("tie_break")),
        ["server"],
        ["start_time", "tie_break"],
        previous_score=previous_non_null("health_score"),
        recency=recency(),
    )
    return with_previous_score.select(
        *output_columns,
        (F.col("health_score") - F.col("previous_score")).alias("score_change"),
        "recency"
    )
