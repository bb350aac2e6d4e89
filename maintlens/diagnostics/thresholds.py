"""Configurable thresholds for the diagnostic."""

from dataclasses import dataclass, field, fields
from typing import Any


def _threshold_field(default: float, description: str) -> Any:
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Thresholds:
    """Count, duration and ratio thresholds used by the reports and checks."""

    top_n: int = _threshold_field(20, "rows per server in each ranked report")
    repeated_failures: int = _threshold_field(
        3, "failures of one statistic that make it a repeat offender"
    )
    failure_streak: int = _threshold_field(
        3, "failures in a row that make a run's streak elevated"
    )
    long_running_minutes: float = _threshold_field(
        10, "mean duration above which a statistic is long-running"
    )
    exhaustion_pct: float = _threshold_field(
        80,
        "share of runs stopped by the time limit above which the budget is exhausted",
    )
    throughput_days: int = _threshold_field(
        7, "length of each of the two adjacent throughput windows"
    )
    throughput_ratio: float = _threshold_field(
        1.5, "slowdown between those windows above which throughput is degrading"
    )
    backlog_runs: int = _threshold_field(
        3, "latest runs in a row with leftovers that make a backlog stale"
    )
    skipped_runs: int = _threshold_field(
        3,
        "latest runs that must all leave a statistic for it to be perpetually skipped",
    )
    efficacy_detail_days: int = _threshold_field(
        14, "how far back the per-run efficacy report looks"
    )
    overhead_pct: float = _threshold_field(
        40, "unattributed share of a run above which its overhead is excessive"
    )
    overhead_min_run_minutes: float = _threshold_field(
        5, "shorter runs are mostly fixed cost, and never flagged for overhead"
    )
    heap_pct: float = _threshold_field(
        30, "share of maintenance time that heaps may take"
    )
    churn_changes: int = _threshold_field(
        10, "parameter changes per server that count as churn"
    )

    def __post_init__(self) -> None:
        invalid_names = [
            threshold.name
            for threshold in fields(self)
            if getattr(self, threshold.name) <= 0
        ]
        if invalid_names:
            raise ValueError(f"Thresholds must be above 0: {', '.join(invalid_names)}")


DEFAULT_THRESHOLDS = Thresholds()
