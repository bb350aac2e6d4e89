"""Definitions of the thirteen diagnostic result sets, whether computed by maintlens or collected from a server."""

# Result sets in ID order, mapped to their identifying columns. The first matching signature is used.
SIGNATURES = {
    "Dashboard": ("Grade", "Score", "Headline"),
    "Recommendations": ("Finding", "Recommendation", "Severity"),
    "RunHealth": ("TotalRuns",),
    "RunDetail": ("RunLabel", "StopReason", "IsKilled"),
    "TopTables": ("TotalDurationSec",),
    "FailingStats": ("FailCount",),
    "LongRunning": ("AvgDurationSec",),
    "ParamHistory": ("TieredThresholds",),
    "ObfuscationMap": ("OriginalName", "ObfuscatedName"),
    "EfficacyTrend": ("WeekLabel", "TrendDirection"),
    "EfficacyDetail": ("DeltaVsPrior",),
    "HighCpuPositions": ("ProcessingPosition", "WorkloadRank"),
    "QSCorrelation": ("CpuTrend", "CpuChangePct"),
}

SET_IDS = {name: set_id for set_id, name in enumerate(SIGNATURES, start=1)}

# Result sets included in reports. A server's obfuscation map holds the original names, so it is always excluded.
REPORTED_SETS = tuple(name for name in SIGNATURES if name != "ObfuscationMap")
