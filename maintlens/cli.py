"""Command-line interface with one subcommand per report or job and one option per parameter."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import NoneType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from maintlens.fleet.csv_export import CSV_OPTIONS
from maintlens.registry import all_queries
from maintlens.session import build_session
from maintlens.sharing import token_map
from maintlens.sharing.export import LeakError, read_map

# Manual and scheduled runs must set the output directory, secret seed and as-of timestamp explicitly.
_REQUIRED_OPTIONS = ("output_dir", "seed", "as_of")

# When called from Python, these jobs also backfill or rerun to demonstrate idempotency. The CLI defaults to one pass.
_SINGLE_PASS_DEFAULTS = {"days_ago": [0], "passes": 1, "recent_days": None}

_SAVE_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS,
    "json": {"ignoreNullFields": "false"},
}

_HELP = {
    "data_dir": "folder that holds the input tables; for reports on the log also loaded:FOLDER, the output of a load",
    "output_dir": "folder that the job writes to, and resumes from",
    "as_of": "the moment to report on, in ISO form, or 'now'",
    "every": "keep running, with a batch at this interval, such as '15 minutes'",
    "seed": "secret that makes tokens stable and unguessable",
}


def decode_reply(spark: SparkSession, reply_path: str, map_dir: str) -> DataFrame:
    """Decode all tokens in a text file using an export's token map or a persistent one."""
    return token_map.decode_text(spark.read.text(reply_path), read_map(spark, map_dir))


def _get_type_parser(annotation: type) -> Callable[[str], object]:
    allowed_types = get_args(annotation) or (annotation,)

    def value(text: str) -> object:
        if NoneType in allowed_types and text.lower() == "none":
            return None
        if allowed_types[0] is datetime:
            return datetime.now() if text == "now" else datetime.fromisoformat(text)
        return allowed_types[0](text)

    return value


def _add_option(
    subparser: argparse.ArgumentParser,
    name: str,
    annotation: type,
    default: object,
    help_text: str,
) -> None:
    flag = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(
                subparser,
                field.name,
                field.type,
                getattr(default, field.name),
                field.metadata.get("meaning", ""),
            )
    elif name in _REQUIRED_OPTIONS or default is inspect.Parameter.empty:
        subparser.add_argument(
            flag, required=True, type=_get_type_parser(annotation), help=help_text
        )
    else:
        if annotation is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            option_kwargs = {
                "type": _get_type_parser(annotation),
                "nargs": "+" if get_origin(annotation) is Sequence else None,
            }
        default = _SINGLE_PASS_DEFAULTS.get(name, default)
        subparser.add_argument(
            flag,
            default=default,
            help=f"{help_text} (default: %(default)s)",
            **option_kwargs,
        )


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[1:]


def build_parser(
    queries: Mapping[str, Callable[..., DataFrame]] | None = None,
    prog: str = "maintlens",
    description: str = "Analytics for database statistics maintenance.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, defaulting to all maintenance reports and jobs."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in (
        queries or {**all_queries(), "decode_reply": decode_reply}
    ).items():
        query_doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=query_doc.splitlines()[0], description=query_doc
        )
        for parameter in _get_query_parameters(query):
            _add_option(
                subparser,
                parameter.name,
                parameter.annotation,
                parameter.default,
                _HELP.get(parameter.name, ""),
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result to a new folder"
        )
        subparser.add_argument(
            "--format", choices=_SAVE_OPTIONS, default="parquet", help="for --save"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
        subparser.set_defaults(query=query)
    return parser


def _get_query_arguments(args: argparse.Namespace) -> dict[str, object]:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(parameter.default):
            return getattr(args, parameter.name)
        fields = dataclasses.fields(parameter.default)
        return dataclasses.replace(
            parameter.default,
            **{field.name: getattr(args, field.name) for field in fields},
        )

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_query_parameters(args.query)
    }


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one report or job, and print or save its result."""
    parser = parser or build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("maintlens").setLevel(logging.INFO)
    try:
        query_kwargs = _get_query_arguments(args)
        result = args.query(build_session(), **query_kwargs)
    except (ValueError, LeakError) as validation_error:
        parser.exit(2, f"maintlens: {validation_error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            2, f"maintlens: there is no {error.getMessageParameters()['path']}\n"
        )
    if args.save:
        result.write.options(**_SAVE_OPTIONS[args.format]).save(
            args.save, format=args.format
        )
    else:
        result.show(args.show, truncate=100)
