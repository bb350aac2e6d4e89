"""Catalog of finding messages and recommendations for each check.

Messages are identical across servers so that fleet reports can deduplicate findings.
Server-specific details belong in the finding's evidence.
"""

from typing import NamedTuple

PROCEDURE = "dbo.run_stats_upkeep"

SEVERITY_RANKS = {"CRITICAL": 1, "WARNING": 2, "INFO": 3}


class Check(NamedTuple):
    """Default severity and messages for a category. ``arguments`` is used in an example procedure call."""

    severity: str
    finding: str
    recommendation: str
    arguments: str | None = None


HEALTH_CHECKS = {
    "KILLED_RUNS": Check(
        "CRITICAL",
        "Runs were killed before they could finish",
        "Check the scheduler's job history, and set a time limit so that runs stop by themselves.",
        "@TimeLimit = 3600",
    ),
    "REPEATED_FAILURES": Check(
        "CRITICAL",
        "The same statistics fail again and again",
        "Fix the cause of the last error, or exclude the statistic until it is fixed.",
    ),
    "TIME_LIMIT_EXHAUSTION": Check(
        "CRITICAL",
        "Nearly every run is stopped by its time limit",
        "Allow more time, add parallel workers or raise the modification threshold.",
        "@StatsInParallel = N'Y'",
    ),
    "SILENT_NOOP_RUN": Check(
        "CRITICAL",
        "Runs report success although they found work and did none",
        "Upgrade the maintenance procedure, and clear any stale parallel queue.",
    ),
    "DEGRADING_THROUGHPUT": Check(
        "CRITICAL",
        "Each statistic takes much longer than in the preceding window",
        "Look for table growth, higher sample rates or competing I/O.",
    ),
    "LONG_RUNNING_STATS": Check(
        "WARNING",
        "Some statistics take very long to update",
        "Let slow statistics fall back to a lower sample rate.",
    ),
    "OVERLAPPING_RUNS": Check(
        "WARNING",
        "Runs overlap without sharing a queue",
        "Move the schedules apart, or run the jobs as parallel workers.",
        "@StatsInParallel = N'Y'",
    ),
    "PERPETUALLY_SKIPPED": Check(
        "WARNING",
        "Some statistics are left in the queue by every run",
        "Schedule an occasional run that takes the oldest statistics first.",
        "@SortOrder = N'DAYS_STALE'",
    ),
    "RECURRING_SAFETY_STOP": Check(
        "WARNING",
        "Runs keep stopping for the same safety reason",
        "Relieve the resource that triggers the stop, or move the maintenance window.",
    ),
    "PRIORITY_PASS_EMPTY": Check(
        "WARNING",
        "The priority pass found nothing while the mop-up pass found work",
        "Lower the modification threshold, so that important statistics are ranked and done first.",
    ),
    "CRITICAL_TABLES_NO_MATCH": Check(
        "WARNING",
        "A critical-table pattern matches no statistic",
        "Check its spelling: a pattern is compared with the whole of schema.table.",
    ),
    "STALE_BACKLOG": Check(
        "WARNING",
        "Qualifying statistics are left over run after run",
        "Allow more time or add parallel workers until the backlog is gone.",
        "@StatsInParallel = N'Y'",
    ),
    "QS_NOT_EFFECTIVE": Check(
        "WARNING",
        "Workload ordering is on, but no update has workload data",
        "Enable Query Store in read-write mode, or go back to ordering by modifications.",
        "@SortOrder = N'MODIFICATION_COUNTER', @QueryStore = N'OFF'",
    ),
    "NOOP_UNCONFIRMED": Check(
        "INFO",
        "Runs found work but didn't log how much of it they did",
        "Compare them with the logged updates, and upgrade if their summaries stay incomplete.",
    ),
    "AG_SECONDARY_BY_DESIGN": Check(
        "INFO",
        "Runs stop at once because the server is a secondary replica",
        "No action is needed; these runs don't count towards the grades.",
    ),
    "QS_PARALLEL_UNRELIABLE": Check(
        "INFO",
        "Workload ordering can't be confirmed, because all its runs are parallel",
        "Judge it by query CPU over time, or by one serial run.",
    ),
    "UNUSED_FEATURES": Check(
        "INFO",
        "Some features have never been used",
        "Consider whether they would help on this server.",
    ),
}

ADVISORY_CHECKS = {
    "SAMPLE_RATE_DEGRADATION": Check(
        "CRITICAL",
        "Sample rates have fallen to where histograms become unreliable",
        "List the tables that need precise statistics as critical, with a sample rate of their own.",
        "@CriticalTables = N'<schema>.<table>', @CriticalSamplePercent = 100",
    ),
    "SUBOPTIMAL_PARAMETERS": Check(
        "WARNING",
        "The latest run used poor parameter choices",
        "Change the job's parameters as the evidence advises.",
    ),
    "EXCESSIVE_OVERHEAD": Check(
        "WARNING",
        "Much of the run time is neither update work nor measured waiting",
        "The figure is inferred. Discovery is the usual cause, so narrow the databases or the plans parsed.",
        "@QueryStoreTopPlans = 200",
    ),
    "HIGH_IMPACT_STATS_DEPRIORITIZED": Check(
        "WARNING",
        "Statistics with the most query CPU came late despite workload ordering",
        "Rank by the CPU metric, and check which critical tables jump the queue.",
        "@QueryStore = N'CPU'",
    ),
    "MOPUP_INEFFECTIVE": Check(
        "WARNING",
        "The mop-up pass had time to spare and updated nothing",
        "Check that its discovery works, or switch it off.",
    ),
    "LOCK_TIMEOUT_INEFFECTIVE": Check(
        "WARNING",
        "Updates keep failing on the lock timeout",
        "Raise the timeout, or maintain the contended tables in a quieter window.",
        "@LockTimeout = 60",
    ),
    "PARAMETER_CHURN": Check(
        "WARNING",
        "Parameters change so often that runs can't be compared",
        "Settle on a preset, and change one parameter at a time.",
    ),
    "RECURRING_RUNTIME_WARNING": Check(
        "WARNING",
        "The same warning codes recur across runs",
        "Fix the conditions behind environmental codes; informational ones only describe the server.",
    ),
    "RUN_HEALTH_TREND": Check(
        "INFO",
        "The latest week compared with the one before",
        "Watch for kills or a backlog that keep growing.",
    ),
    "PARAMETER_HISTORY": Check(
        "INFO",
        "Parameters changed between runs",
        "Confirm that the changes were intended.",
    ),
    "TOP_TABLES": Check(
        "INFO",
        "The tables that take the most maintenance time",
        "Start here when lowering sample rates or splitting the job.",
    ),
    "VERSION_HISTORY": Check(
        "INFO",
        "The versions of the maintenance procedure that ran",
        "Keep the fleet on one version.",
    ),
    "QS_EFFICACY": Check(
        "INFO",
        "How soon the highest-workload statistics were refreshed",
        "Order by workload if they come late.",
    ),
    "QS_INFLECTION": Check(
        "INFO",
        "The server switched to workload ordering",
        "Compare the periods before and after to see what the switch achieved.",
    ),
    "QS_PERFORMANCE_TREND": Check(
        "INFO",
        "Whether queries got cheaper after their statistics were updated",
        "Look into the plans that use degrading statistics.",
    ),
    "WORKLOAD_CONCENTRATION": Check(
        "INFO",
        "How query CPU is spread over the statistics",
        "No action is needed; a few statistics carrying most of the load is normal.",
    ),
    "FAILURE_CLUSTERING": Check(
        "INFO",
        "Most failures share one error, hour or table",
        "Look for the one cause that they have in common.",
    ),
    "QS_COVERAGE_DRIFT": Check(
        "INFO",
        "Fewer updates have workload data than in the week before",
        "Check that Query Store is still writable and capturing.",
    ),
    "PARALLEL_OPPORTUNITY": Check(
        "INFO",
        "Serial runs keep reaching the time limit",
        "Start several workers that share one queue.",
        "@StatsInParallel = N'Y'",
    ),
    "MOPUP_MISSING_PAGECOUNT": Check(
        "INFO",
        "Mop-up updates were logged without a page count",
        "Upgrade the maintenance procedure; until then, size figures leave those updates out.",
    ),
    "HEAP_TIME_BUDGET": Check(
        "INFO",
        "Heaps take a large share of the maintenance time",
        "Check them for forwarded records, and consider clustered indexes.",
    ),
    "CRITICAL_TABLES_COVERAGE": Check(
        "INFO",
        "How early the statistics of critical tables are processed",
        "Put critical tables first if they come late.",
        "@CriticalTablesFirst = N'Y'",
    ),
}
