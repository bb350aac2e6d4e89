"""The five kinds of row that the maintenance tool logs, and the XML fields of each."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.timing import parse_iso_time
from maintlens.functions.xml import with_xml_fields


@dataclass(frozen=True)
class RowKind:
    """A command type and its XML root element. The field dictionaries map column names to element names."""

    command_type: str
    root: str
    texts: dict[str, str] = field(default_factory=dict)
    integers: dict[str, str] = field(default_factory=dict)
    times: dict[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> dict[str, str]:
        return {**self.texts, **self.integers, **self.times}

    def matches(self) -> Column:
        """Return whether a log row is of this kind."""
        return F.col("command_type") == self.command_type

    def own_document(self) -> Column:
        """Return a log row's XML document if the row is of this kind, otherwise null."""
        return F.expr(f"if(command_type = '{self.command_type}', extended_info, NULL)")

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse log rows of this kind into typed columns, adding ``has_fields`` to flag usable XML documents."""
        parsed = with_xml_fields(
            df,
            "extended_info",
            self.root,
            self.fields,
            self.integers,
            readable="has_fields",
        )
        return (
            parsed.withColumns({name: parse_iso_time(name) for name in self.times})
            if self.times
            else parsed
        )


START = RowKind(
    "RUN_START",
    "Parameters",
    texts={
        "run_label": "RunLabel",
        "version": "Version",
        "databases": "Databases",
        "preset": "Preset",
        "sort_order": "SortOrder",
        "query_store": "QueryStore",
        "mop_up_pass": "MopUpPass",
        "stats_in_parallel": "StatsInParallel",
        "critical_tables": "CriticalTables",
    },
    integers={
        "time_limit": "TimeLimit",
        "modification_threshold": "ModificationThreshold",
        "tiered_thresholds": "TieredThresholds",
        "statistics_sample": "StatisticsSample",
        "lock_timeout": "LockTimeout",
        "first_time_cap_rows": "FirstTimeFullScanCapRows",
        "abort_on_integrity_error": "AbortOnIntegrityError",
    },
)

END = RowKind(
    "RUN_END",
    "Summary",
    texts={
        "run_label": "RunLabel",
        "stop_reason": "StopReason",
        "warning_codes": "WarningsCodes",
    },
    integers={
        "stats_found": "StatsFound",
        "stats_processed": "StatsProcessed",
        "stats_failed": "StatsFailed",
        "stats_remaining": "StatsRemaining",
        "enrichment_skipped": "QSEnrichmentSkipped",
        "delay_wait_ms": "DelayWaitMs",
        "redo_wait_ms": "AgRedoWaitMs",
        "retry_backoff_ms": "RetryBackoffMs",
        "queue_claim_ms": "QueueClaimMs",
    },
)

UPDATE = RowKind(
    "UPDATE_STATISTICS",
    "ExtendedInfo",
    texts={
        "run_label": "RunLabel",
        "qualify_reason": "QualifyReason",
        "workload_metric": "QSMetric",
    },
    integers={
        "queue_total": "QueueTotal",
        "done_by_all_workers": "GlobalStatsDone",
        "position": "ProcessingPosition",
        "from_mop_up": "FromMopUp",
        "modification_counter": "ModificationCounter",
        "row_count": "RowCount",
        "page_count": "PageCount",
        "is_heap": "IsHeap",
        "sample_percent": "SamplePercent",
        "is_critical": "IsCritical",
        "workload_score": "QSPriorityBoost",
        "plan_count": "QSPlanCount",
        "executions": "QSExecutions",
        "cpu_ms": "QSTotalCpuMs",
        "memory_grant_kb": "QSMemoryGrantKB",
        "tempdb_pages": "QSTempdbPages",
    },
)

DENIED = RowKind(
    "RUN_DENIED",
    "Denied",
    integers={"denied_session": "DeniedSessionId", "holder_session": "HolderSessionId"},
    times={"lock_acquired_at": "LockAcquiredAt"},
)

REMAINING = RowKind(
    "RUN_REMAINING",
    "Remaining",
    texts={"run_label": "RunLabel"},
    integers={"truncated": "Truncated"},
)
