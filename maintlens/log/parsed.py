"""Command log views for reports, backed by either the raw log or the ingested typed tables."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maintlens.functions.timing import in_lookback_window
from maintlens.log import ingest
from maintlens.log.kinds import END, REMAINING, START, UPDATE
from maintlens.log.remainders import parse_remainders
from maintlens.log.runs import assemble_runs
from maintlens.log.updates import (
    TOTALS_INPUT_COLUMNS,
    with_totals_struct,
    is_skip_marker,
    parse_updates,
    update_outcomes,
    with_context,
    with_outcomes,
)
from maintlens.sources.store import Publication
from maintlens.sources.tables import DEFAULT_AS_OF, read_table
from maintlens.workspace import stage, stage_partitioned

# Prefix an ingestion output directory with this to read its typed tables. They exclude rows that were
# quarantined or outside the ingestion window, so reading them is opt-in.
LOADED = "loaded:"

_MARKER_COLUMNS = ["log_id", "server", "start_time", "end_time", "extended_info"]

# Allows partition pruning: reports read one command type, and many read only failed or scored updates.
_PARTITION_COLUMNS = ["command_type", "failed", "scored"]


@dataclass(frozen=True)
class ParsedLog:
    """Runs, updates and remaining queues that are cheap to read repeatedly."""

    runs: DataFrame
    updates: DataFrame
    remainders: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        return self.updates

    def stored_updates(self, columns: list[str]) -> DataFrame:
        return self.updates.select(columns)

    def parsed(self, update_columns: list[str]) -> "ParsedLog":
        """Stage the runs with all their update totals, computed in one pass, for reuse across reports."""
        return ParsedLog(
            stage(with_totals_struct(self.runs, self.updates), "runs"),
            self.updates,
            self.remainders,
        )


@dataclass
class RawLog:
    """The ``ParsedLog`` views over raw log rows. Each parses only the XML fields used downstream."""

    rows: DataFrame

    @cached_property
    def runs(self) -> DataFrame:
        return assemble_runs(self.rows)

    @cached_property
    def updates(self) -> DataFrame:
        return parse_updates(self.rows)

    @cached_property
    def remainders(self) -> DataFrame:
        return parse_remainders(self.rows)

    @cached_property
    def outcomes(self) -> DataFrame:
        """The updates without their XML fields."""
        return update_outcomes(self.rows)

    def stored_updates(self, columns: list[str]) -> DataFrame:
        """Stage the given update columns in a scratch table so that repeated reads don't reparse the XML."""
        return stage(self.updates.select(columns), "updates")

    def parsed(self, update_columns: list[str]) -> ParsedLog:
        """Stage the parsed updates and the few marker rows in one scan of the log, for reuse across reports."""
        is_marker = F.col("command_type").isin(
            [kind.command_type for kind in (START, END, REMAINING)]
        )
        df = self.rows.filter(
            is_marker | (UPDATE.matches() & ~is_skip_marker())
        ).withColumns(
            {
                "marker": F.when(is_marker, F.struct(*_MARKER_COLUMNS)),
                "extended_info": UPDATE.own_document(),
            }
        )
        columns = list(dict.fromkeys([*update_columns, *TOTALS_INPUT_COLUMNS]))
        typed = with_context(with_outcomes(df)).select(
            *columns, "command_type", "marker"
        )
        staged = stage_partitioned(typed, "log", _PARTITION_COLUMNS)
        markers = staged.select("command_type", "marker.*")
        updates = staged.filter(UPDATE.matches()).select(columns)
        return ParsedLog(
            assemble_runs(markers, packed=True), updates, parse_remainders(markers)
        ).parsed(columns)


def open_log(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
) -> RawLog | ParsedLog:
    """Open a raw log or the typed tables at ``loaded:FOLDER``, optionally limited to the last ``days_back`` days."""

    def filter_window(df: DataFrame) -> DataFrame:
        if days_back is None:
            return df
        lookback = timedelta(days=days_back)
        if ingest.DAY in df.columns:
            df = df.filter(
                F.col(ingest.DAY).between((as_of - lookback).date(), as_of.date())
            )
        return df.filter(in_lookback_window("start_time", lookback, as_of))

    if not str(data_dir).startswith(LOADED):
        return RawLog(filter_window(read_table(spark, data_dir, "command_log")))
    tables = Publication(spark, data_dir.removeprefix(LOADED))
    starts, ends, *rest = (
        filter_window(tables.read(name))
        for name in ("run_starts", "run_ends", "updates", "remainders")
    )
    return ParsedLog(ingest.loaded_runs(starts, ends), *rest)
