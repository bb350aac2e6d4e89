"""Job validation and resolution of presets, overrides and stop times into effective settings."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import matching_labels, lookup
from maintlens.functions.text import parse_lowercase_list, normalize_keyword
from maintlens.functions.timing import elapsed, interval
from maintlens.plans.ordering import SORT_ORDERS
from maintlens.workload.scores import METRICS

DEFAULT_THRESHOLD = 5000


class Preset(NamedTuple):
    """Defaults for the settings that a job leaves unset. ``None`` means unlimited or disabled."""

    time_limit: int | None
    sort_order: str
    query_store: str
    mop_up_pass: str
    sample_percent: int | None
    long_running_minutes: int | None


PRESETS = {
    "DEFAULT": Preset(18000, "MODIFICATION_COUNTER", "OFF", "N", None, None),
    "NIGHTLY": Preset(3600, "QUERY_STORE", "CPU", "Y", None, 10),
    "WEEKLY_FULL": Preset(14400, "QUERY_STORE", "CPU", "Y", 100, 30),
    "OLTP_LIGHT": Preset(1800, "MODIFICATION_COUNTER", "OFF", "N", None, None),
    "WAREHOUSE": Preset(None, "ROWS", "OFF", "N", 100, None),
}

# Presets that allow thresholds tiered by table size, unless the job sets an explicit threshold.
TIERED_PRESETS = ("DEFAULT", "NIGHTLY", "WEEKLY_FULL")

_KEYWORD_COLUMNS = (
    "target_norecompute",
    "filtered_mode",
    "mop_up_pass",
    "sort_order",
    "query_store",
)
_LIST_COLUMNS = (
    "database_list",
    "table_list",
    "statistics_list",
    "exclude_tables",
    "exclude_statistics",
    "critical_tables",
)
_CLOCK_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def _seconds_until_stop_time() -> Column:
    """Return the seconds from the job's start to the first occurrence of its stop time strictly after it."""
    hours, minutes = (
        F.substring("stop_by_time", offset, 2).try_cast("int") for offset in (1, 4)
    )
    same_day = F.col("start_at").cast("date").cast(
        "timestamp_ntz"
    ) + F.make_dt_interval(hours=hours, mins=minutes)
    stop_at = F.when(same_day > F.col("start_at"), same_day).otherwise(
        same_day + interval(timedelta(days=1))
    )
    return elapsed("start_at", stop_at, timedelta(seconds=1))


def resolve_jobs(jobs: DataFrame) -> DataFrame:
    """Normalize keywords, parse lists into lowercase arrays and fill unset options from each job's preset.

    Adds ``budget_seconds`` (null means unlimited; a stop time overrides the time limit), ``valid``, and
    ``invalid_options``, the names of the options that failed validation.
    """
    preset = F.coalesce(normalize_keyword("preset"), F.lit("DEFAULT"))
    normalized = jobs.withColumns(
        {
            "preset": preset,
            "allows_tiers": preset.isin(*TIERED_PRESETS)
            & F.isnull("modification_threshold"),
            "modification_threshold": F.coalesce(
                "modification_threshold", F.lit(DEFAULT_THRESHOLD)
            ),
            **{name: normalize_keyword(name) for name in _KEYWORD_COLUMNS},
            **{name: parse_lowercase_list(name) for name in _LIST_COLUMNS},
        }
    )
    defaults = {
        setting: lookup(
            "preset",
            {name: getattr(values, setting) for name, values in PRESETS.items()},
        )
        for setting in Preset._fields
    }
    invalid_options = matching_labels(
        {
            "preset": ~F.col("preset").isin(*PRESETS),
            "sort_order": ~F.col("sort_order").isin(*SORT_ORDERS),
            "query_store": ~F.col("query_store").isin("OFF", *METRICS),
            "stop_by_time": ~F.col("stop_by_time").rlike(_CLOCK_TIME_PATTERN),
        }
    )
    with_defaults = normalized.withColumns(
        {
            "invalid_options": invalid_options,
            **{
                setting: F.coalesce(setting, value)
                for setting, value in defaults.items()
            },
        }
    )
    return with_defaults.withColumns(
        {
            "valid": F.size("invalid_options") == 0,
            "budget_seconds": F.coalesce(_seconds_until_stop_time(), "time_limit"),
        }
    )


def job_settings(resolved_jobs: DataFrame) -> DataFrame:
    """Select each resolved job's effective settings. All settings are null for invalid jobs."""
    settings = ["preset", "budget_seconds", *Preset._fields[1:]]
    return resolved_jobs.select(
        "job_id",
        "valid",
        *[F.when(F.col("valid"), F.col(name)).alias(name) for name in settings]
    )
