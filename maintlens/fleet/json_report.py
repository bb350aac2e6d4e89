"""Write one consolidated JSON document per sweep without ever holding a whole document in a single value.

Each document is written as lines containing one finding, row or bracket. Concatenating the part files in a sweep's
partition directory, in part-number order, yields the full document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics.catalog import SEVERITY_RANKS
from maintlens.fleet.answers import (
    RESPONSE_KEY,
    FINDING_COLUMN_TITLES,
    get_responses,
    findings_of,
    explode_records,
    get_result_table,
)
from maintlens.fleet.issues import cross_server_entries, sweep_summary
from maintlens.fleet.status import server_counts
from maintlens.functions.basics import sum_if
from maintlens.operators.groups import union_all
from maintlens.operators.joins import skew_join
from maintlens.sources.store import Publication
from maintlens.workspace import materialize

REPORTS = "reports"

_HEADER, _FINDINGS, _CROSS_SERVER, _BETWEEN, _DETAILS, _FOOTER = range(6)
_SORT_COLUMNS = ["sweep_id", "section", "server", "part", "set_name", "row_num"]
_MAX_ROW_NUM = 2**63 - 1

# Indentation identifies the line type, so a document can be validated without reassembling it.
_FINDING_INDENT = 1
_SERVER_INDENT = 2
_SET_INDENT = 4
_ROW_INDENT = 6

_HEADER_SCHEMA = """
    ServersAnalyzed bigint, Completed bigint, Failed bigint, Summary map<string, bigint>,
    CrossServerFindings array<map<string, string>>
"""


def _to_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def _build_recommendation(server: Column, finding: Column) -> Column:
    return F.struct(
        server.alias("Server"),
        *[finding[name].alias(title) for name, title in FINDING_COLUMN_TITLES.items()],
    )


def _build_line(
    section: int,
    text: Column | str,
    server: Column | str = "",
    part: int = 0,
    set_name: Column | str = "",
    row_num: Column | int = 0,
) -> Column:
    """Build a struct of a line's text and the sort keys that position it in the document."""
    sort_keys = [
        F.lit(section),
        F.lit(server),
        F.lit(part),
        F.lit(set_name),
        F.lit(row_num).cast("bigint"),
    ]
    return F.struct(
        *[value.alias(name) for name, value in zip(_SORT_COLUMNS[1:], sort_keys)],
        F.lit(text).alias("value"),
    )


def _format_item(indent: int, is_first: Column, text: Column) -> Column:
    return F.concat(F.lit(" " * indent), F.when(is_first, "").otherwise(","), text)


def _format_opening(key: Column, bracket: str) -> Column:
    """Format a quoted, escaped JSON key followed by the opening bracket of its value."""
    return F.concat(
        F.regexp_replace(_to_json(F.array(key)), r"\A\[|\]\z", ""), F.lit(f":{bracket}")
    )


def _build_sweep_lines(sweeps: DataFrame) -> DataFrame:
    cross_findings = F.coalesce("cross", F.array())
    header = F.struct(
        F.col("sweep_id").alias("SweepId"),
        F.col("servers_analyzed").alias("ServersAnalyzed"),
        F.col("completed").alias("Completed"),
        F.col("failed").alias("Failed"),
        F.struct(
            *[F.col(name.lower()).alias(name.title()) for name in SEVERITY_RANKS]
        ).alias("Summary"),
        cross_findings.alias("CrossServerFindings"),
    )
    wrapper_lines = F.array(
        _build_line(
            _HEADER, F.regexp_replace(_to_json(header), r"\}\z", ',"Recommendations":[')
        ),
        _build_line(_BETWEEN, '],"ServerDetails":{'),
        _build_line(_FOOTER, "}}"),
    )

    def build_finding_line(finding: Column, index: Column) -> Column:
        is_first = (index == 0) & F.isnull("first_with_findings")
        return _build_line(
            _CROSS_SERVER,
            _format_item(_FINDING_INDENT, is_first, _to_json(finding)),
            row_num=index,
        )

    return sweeps.select(
        "sweep_id",
        F.inline(
            F.concat(wrapper_lines, F.transform(cross_findings, build_finding_line))
        ),
    )


def _build_server_lines(servers: DataFrame) -> DataFrame:
    server = F.col("server")

    def build_finding_line(finding: Column, index: Column) -> Column:
        is_first = (index == 0) & (server == F.col("first_with_findings"))
        text = _format_item(
            _FINDING_INDENT, is_first, _to_json(_build_recommendation(server, finding))
        )
        return _build_line(_FINDINGS, text, server, row_num=index)

    def build_bracket_lines(set_name: Column, index: Column) -> Column:
        return F.array(
            _build_line(
                _DETAILS,
                _format_item(_SET_INDENT, index == 0, _format_opening(set_name, "[")),
                server,
                1,
                set_name,
            ),
            _build_line(
                _DETAILS, " " * _SET_INDENT + "]", server, 1, set_name, _MAX_ROW_NUM
            ),
        )

    wrapper_lines = F.array(
        _build_line(
            _DETAILS,
            _format_item(
                _SERVER_INDENT,
                server == F.col("first_server"),
                _format_opening(server, "{"),
            ),
            server,
        ),
        _build_line(_DETAILS, " " * _SERVER_INDENT + "}", server, 2),
    )
    lines = F.concat(
        F.transform("findings", build_finding_line),
        wrapper_lines,
        F.flatten(F.transform("sets", build_bracket_lines)),
    )
    return servers.select("sweep_id", F.inline(lines))


def build_document_lines(
    calls: DataFrame, long_rows: DataFrame | None = None
) -> DataFrame:
    """Return one row per line of each sweep's document, with its sort columns and its text in ``value``."""
    responses = materialize(get_responses(calls, long_rows=long_rows))
    servers = responses.withColumn(
        "recommendations", get_result_table("Recommendations")
    ).select(
        *RESPONSE_KEY,
        findings_of("recommendations").alias("findings"),
        F.sort_array(
            F.filter("tables", lambda table: table["row_count"] > 0)["set_name"]
        ).alias("sets"),
        F.when(F.col("recommendations.row_count") > 0, F.col("server")).alias(
            "with_findings"
        ),
    )
    first_servers = servers.groupBy("sweep_id").agg(
        F.min("server").alias("first_server"),
        F.min("with_findings").alias("first_with_findings"),
    )
    cross_findings = F.sort_array(
        F.collect_list(
            _build_recommendation(F.col("server"), F.struct(*FINDING_COLUMN_TITLES))
        )
    )
    sweeps = first_servers.join(
        sweep_summary(server_counts(calls), responses), "sweep_id"
    ).join(
        cross_server_entries(responses)
        .groupBy("sweep_id")
        .agg(cross_findings.alias("cross")),
        "sweep_id",
        "left",
    )
    text = _format_item(_ROW_INDENT, F.col("row_num") == 1, _to_json(F.col("record")))
    record_line = _build_line(
        _DETAILS, text, F.col("server"), 1, F.col("set_name"), F.col("row_num")
    )
    record_lines = (
        explode_records(responses) if long_rows is None else long_rows
    ).select("sweep_id", F.inline(F.array(record_line)))
    return union_all(
        [
            _build_sweep_lines(sweeps),
            _build_server_lines(skew_join(servers, first_servers, ["sweep_id"])),
            record_lines,
        ]
    )


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Parse written lines and return one row per document with its header fields and content counts."""
    indent = F.length("value") - F.length(F.ltrim("value"))
    item = F.regexp_replace("value", r"\A *,?", "")

    def parse_json_if(condition: Column, text: Column, schema: str) -> Column:
        return F.from_json(F.when(condition, text), schema, {"mode": "FAILFAST"})

    parsed_lines = lines.select(
        "sweep_id",
        parse_json_if(
            F.col("value").startswith("{"),
            F.concat("value", F.lit("]}")),
            _HEADER_SCHEMA,
        ).alias("header"),
        parse_json_if(indent == _FINDING_INDENT, item, "map<string, string>").alias(
            "finding"
        ),
        ((indent == _SET_INDENT) & F.col("value").endswith("[")).alias("opens_set"),
        parse_json_if(indent == _ROW_INDENT, item, "map<string, string>").alias("row"),
    )
    header_fields = {
        "servers_analyzed": F.col("header.ServersAnalyzed"),
        "completed": F.col("header.Completed"),
        "failed": F.col("header.Failed"),
        **{
            name.lower(): F.col("header.Summary")[name.title()]
            for name in SEVERITY_RANKS
        },
    }
    return parsed_lines.groupBy("sweep_id").agg(
        *[F.max(value).alias(name) for name, value in header_fields.items()],
        F.count("finding").alias("recommendations"),
        F.sum(F.array_size("header.CrossServerFindings")).alias("cross_server"),
        F.count_if("opens_set").alias("detail_sets"),
        F.count("row").alias("detail_rows"),
        sum_if(
            F.isnotnull("row"),
            F.size("row") - F.size(F.array_compact(F.map_values("row"))),
        ).alias("null_cells"),
    )


def publish_json(
    calls: DataFrame, output_dir: str, long_rows: DataFrame | None = None
) -> DataFrame:
    """Publish one document per sweep with a response, preserving nulls, then read back and summarize the output."""
    spark = calls.sparkSession
    # Materialize first: range partitioning samples its input, which would compute the lines twice.
    lines = (
        materialize(build_document_lines(calls, long_rows))
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    with Publication(spark, output_dir).new_edition() as edition_dir:
        lines.select("sweep_id", "value").write.partitionBy("sweep_id").text(
            f"{edition_dir}/{REPORTS}"
        )
    written_lines = spark.read.text(f"{edition_dir}/{REPORTS}")
    sweep_id = F.col("sweep_id") if "sweep_id" in written_lines.columns else F.lit(None)
    return summarize_lines(
        written_lines.withColumn("sweep_id", sweep_id.cast("bigint"))
    )
