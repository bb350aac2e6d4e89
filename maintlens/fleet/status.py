"""Per-server response status for each sweep. A failed server or sweep does not block the others."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.fleet.answers import RESPONSE_KEY, with_server
from maintlens.functions.basics import sum_if
from maintlens.operators.groups import with_group_totals
from maintlens.sources.store import Publication

STATUS = "status"
FAILURES = "failures"
FAILED_SWEEPS = "failed_sweeps"

_logger = logging.getLogger(__name__)


def _deduplicate_entries(calls_df: DataFrame) -> DataFrame:
    """Aggregate calls to one row per sweep and server, grouping blank entries under a null server."""
    answer_call_id = F.max(F.when(F.col("error_text").isNull(), F.col("call_id")))
    entries_df = (
        with_server(calls_df)
        .groupBy(*RESPONSE_KEY)
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("server_entry").alias("spellings"),
            F.when(answer_call_id.isNull(), "Failed")
            .otherwise("Complete")
            .alias("status"),
            answer_call_id.alias("answer_call_id"),
            F.sum("elapsed_seconds").alias("seconds"),
            F.when(answer_call_id.isNull(), F.max_by("error_text", "call_id")).alias(
                "last_error"
            ),
        )
    )
    has_server = F.col("server").isNotNull()
    return with_group_totals(
        entries_df,
        ["sweep_id"],
        servers_completed=F.count_if(has_server & (F.col("status") == "Complete")),
        servers_failed=F.count_if(has_server & (F.col("status") == "Failed")),
        blank_entries=sum_if(~has_server, "calls"),
    )


def publish_status(calls_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish each server's status, the failed servers, and the sweeps with no successful response.

    Server names are matched ignoring case and surrounding whitespace. Returns the status table.
    """
    entries_df = _deduplicate_entries(calls_df)
    status_df = entries_df.filter(F.col("server").isNotNull())
    failed_sweeps_df = entries_df.filter("servers_completed = 0").select(
        "sweep_id",
        "servers_failed",
        "blank_entries",
        F.lit("No server returned a diagnostic.").alias("error"),
    )
    published_tables = Publication(calls_df.sparkSession, output_dir).publish(
        {
            STATUS: status_df,
            FAILURES: status_df.filter("status = 'Failed'").select(
                *RESPONSE_KEY, "calls", "seconds", "last_error"
            ),
            FAILED_SWEEPS: failed_sweeps_df.distinct(),
        }
    )
    if failed_count := published_tables[FAILED_SWEEPS].count():
        _logger.error(
            "No server answered in %d sweep(s); see %s under %s.",
            failed_count,
            FAILED_SWEEPS,
            output_dir,
        )
    return published_tables[STATUS]


def server_counts(calls_df: DataFrame) -> DataFrame:
    """Return ``servers_analyzed``, ``completed`` and ``failed`` counts for each sweep with a non-null server."""
    return (
        with_server(calls_df)
        .filter(F.col("server").isNotNull())
        .groupBy(*RESPONSE_KEY)
        .agg(F.bool_or(F.col("error_text").isNull()).alias("answered"))
        .groupBy("sweep_id")
        .agg(
            F.count("*").alias("servers_analyzed"),
            F.count_if("answered").alias("completed"),
            F.count_if(~F.col("answered")).alias("failed"),
        )
    )
