"""Report sharing jobs for a data directory. Jobs write to ``output_dir``, which defaults to a scratch path."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maintlens.diagnostics.envelope import (
    DEFAULT_DIAGNOSTIC_OPTIONS,
    DiagnosticOptions,
    read_envelope,
)
from maintlens.diagnostics.queries import server_diagnostic
from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.fleet.own_diagnostic import as_records
from maintlens.functions.timing import instant
from maintlens.sources.tables import DEFAULT_AS_OF, read_table, read_tables
from maintlens.workspace import new_scratch_path
