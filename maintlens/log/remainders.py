"""Parse remainder rows, which list the statistics still queued when a run stopped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import is_true
from maintlens.functions.text import trim_to_null
from maintlens.functions.xml import with_parsed_xml
from maintlens.log.kinds import REMAINING
from maintlens.names import RUN_KEY, STATISTIC_NAME_COLUMNS
from maintlens.operators.groups import first_per_group

# Maps each of the four name columns to its attribute on a <Stat> element.
_ATTRIBUTES = dict(zip(STATISTIC_NAME_COLUMNS, ("_db", "_schema", "_object", "_name")))

_SCHEMA = """
    RunLabel array<string>, Truncated array<string>,
    Stat array<struct<_db: string, _schema: string, _object: string, _name: string>>
"""


def parse_remainders(log: DataFrame) -> DataFrame:
    """Parse each remainder row into ``run_label``, ``truncated`` and ``queue``, an ordered array of statistics."""
    parsed = with_remainder(log.filter(REMAINING.matches()), F.col("extended_info"))
    return parsed.select("log_id", "server", "start_time", "remainder.*")


def with_remainder(df: DataFrame, document: Column) -> DataFrame:
    """Add the parsed fields as a ``remainder`` struct, null unless ``document`` is well-formed remainder XML."""
    queue = F.transform(
        "remainder.Stat",
        lambda stat: F.struct(
            *[
                F.lower(stat[attribute]).alias(name)
                for name, attribute in _ATTRIBUTES.items()
            ]
        ),
    )
    fields = F.struct(
        trim_to_null(F.get("remainder.RunLabel", 0)).alias("run_label"),
        trim_to_null(F.get("remainder.Truncated", 0))
        .try_cast("bigint")
        .alias("truncated"),
        queue.alias("queue"),
    )
    parsed = with_parsed_xml(df, "remainder", document, REMAINING.root, _SCHEMA)
    return parsed.withColumn("remainder", F.when(F.isnotnull("remainder"), fields))


def queued_statistics(remainders: DataFrame) -> DataFrame:
    """Return one row per run and unprocessed statistic, with its 1-based queue position as ``depth``.

    If a run has several remainder rows, only the last one written is used.
    """
    latest = first_per_group(
        remainders.filter(F.col("run_label").isNotNull()), RUN_KEY, [F.desc("log_id")]
    )
    queued = latest.select(
        *RUN_KEY, "truncated", F.posexplode("queue").alias("index", "statistic")
    )
    return (
        queued.select(*RUN_KEY, "statistic.*", "index", "truncated")
        .dropna(subset=STATISTIC_NAME_COLUMNS)
        .groupBy(*RUN_KEY, *STATISTIC_NAME_COLUMNS)
        .agg(
            (F.min("index") + 1).cast("bigint").alias("depth"),
            is_true(F.max("truncated") == 1).alias("truncated"),
        )
    )
