"""Resolve the databases and statistics in each job's scope.

A multi-tenant server has many jobs and many databases, so job selectors are converted to join keys
to avoid a per-server cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import is_true, matching_labels, lookup
from maintlens.functions.text import matches_any
from maintlens.names import (
    DATABASE_KEY,
    STATISTIC_NAME_COLUMNS,
    lowercase_names,
    schema_and_object,
)
from maintlens.operators.joins import skew_join
from maintlens.operators.matching import like_join
from maintlens.workspace import materialize

_DATABASE_KEYWORDS = (
    "all_databases",
    "system_databases",
    "user_databases",
    "availability_group_databases",
)


def _databases(catalog: DataFrame) -> DataFrame:
    """Return each server's databases with their statistic counts and matching selector keywords."""
    is_system = F.bool_or("is_system_database")
    flags = (F.lit(True), is_system, ~is_system, F.bool_or("in_availability_group"))
    return (
        lowercase_names(catalog)
        .groupBy(*DATABASE_KEY)
        .agg(
            F.count("*").alias("statistics"),
            matching_labels(dict(zip(_DATABASE_KEYWORDS, flags))).alias("keywords"),
        )
    )


def select_databases(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the databases that match each resolved job's ``database_list``, applying ``-entry`` exclusions."""
    databases = materialize(_databases(catalog))
    exclusion_entries = F.filter("database_list", lambda entry: entry.startswith("-"))
    selectors = jobs.select(
        "job_id",
        "server",
        F.transform(exclusion_entries, lambda entry: F.substr(entry, F.lit(2))).alias(
            "exclusions"
        ),
        F.explode("database_list").alias("selector"),
    ).filter(~F.col("selector").startswith("-"))

    is_keyword = F.col("selector").isin(*_DATABASE_KEYWORDS)
    database_keywords = databases.withColumn("selector", F.explode("keywords"))
    keyword_matches = database_keywords.join(
        selectors.filter(is_keyword), ["server", "selector"]
    )
    pattern_matches = like_join(
        databases,
        selectors.filter(~is_keyword),
        ["server"],
        "database_name",
        "selector",
    )

    excluded_patterns = F.array_except("exclusions", F.lit(list(_DATABASE_KEYWORDS)))
    is_excluded = F.arrays_overlap("exclusions", "keywords") | matches_any(
        "database_name", excluded_patterns
    )
    matches = keyword_matches.unionByName(pattern_matches)
    return (
        matches.filter(~is_excluded)
        .select("job_id", "database_name", "server", "statistics")
        .distinct()
    )


def prepare_statistics(catalog: DataFrame) -> DataFrame:
    """Lowercase catalog names and add ``target``, each statistic's quoted SQL identifier in its original case."""
    escaped_names = [
        F.replace(name, F.lit("]"), F.lit("]]")) for name in STATISTIC_NAME_COLUMNS
    ]
    return lowercase_names(
        catalog.withColumn(
            "target", F.format_string("[%s].[%s].[%s] ([%s])", *escaped_names)
        )
    )


def _prefix_with_kind(kind: str, name: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), name)


def expand_job_requests(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expand each resolved job into one row per database and ``request`` key: a statistic, a table or ``any``.

    ``source`` is DIRECT if the job lists statistics by name, and DISCOVERY otherwise. DIRECT requests
    ignore the job's table list, but its other filters still apply.
    """
    is_direct = F.size("statistics_list") > 0
    request_keys = (
        F.when(
            is_direct,
            F.transform(
                "statistics_list", lambda name: _prefix_with_kind("statistic", name)
            ),
        )
        .when(
            F.size("table_list") > 0,
            F.transform("table_list", lambda name: _prefix_with_kind("table", name)),
        )
        .otherwise(F.lit(["any"]))
    )
    return (
        skew_join(
            select_databases(jobs, catalog).select("job_id", "database_name"),
            jobs,
            ["job_id"],
        )
        .withColumn("source", F.when(is_direct, "DIRECT").otherwise("DISCOVERY"))
        .withColumn("request", F.explode(request_keys))
        .drop("database_list", "table_list", "statistics_list")
    )


def candidate_scope(requests: DataFrame, statistics: DataFrame) -> DataFrame:
    """Join job requests to matching statistics and apply each job's filters, keeping job and statistic columns."""
    request_keys = F.array(
        F.lit("any"),
        _prefix_with_kind("table", schema_and_object()),
        _prefix_with_kind(
            "statistic", F.concat_ws(".", schema_and_object(), "statistics_name")
        ),
    )
    keyed_statistics = statistics.withColumn("request", F.explode(request_keys))

    is_filtered = F.col("stat_filter").isNotNull()
    is_excluded = (
        matches_any(schema_and_object(), "exclude_tables")
        | matches_any("statistics_name", "exclude_statistics")
        | lookup(
            "target_norecompute",
            {"Y": ~F.col("no_recompute"), "N": F.col("no_recompute")},
        )
        | lookup("filtered_mode", {"ONLY": ~is_filtered, "EXCLUDE": is_filtered})
        | (F.col("skip_cci") & F.col("has_cci"))
        | (F.col("skip_ncci") & F.col("has_ncci"))
    )
    candidates = keyed_statistics.filter(~is_true("is_stretched")).join(
        requests, [*DATABASE_KEY, "request"]
    )
    return candidates.filter(~is_true(is_excluded)).drop("request")


def is_critical() -> Column:
    """Return whether a candidate statistic belongs to one of its job's critical tables."""
    return matches_any(schema_and_object(), "critical_tables")
