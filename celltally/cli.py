"""Command-line interface. Each command is a function whose parameters after ``spark`` become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from celltally import commands
from celltally.analytics import queries as analytics
from celltally.graph import queries as graph
from celltally.models import queries as models
from celltally.plans import queries as plans
from celltally.plans.cross_check import ReportsDisagree
from celltally.plans.lake_archive import ArchiveDamaged
from celltally.quality import queries as quality
from celltally.session import build_session
from celltally.streaming import queries as streaming

log = logging.getLogger(__name__)

QUERY_MODULES = (analytics, quality, graph, models, plans, streaming)

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, 1 if a check finds mismatches and 2 if a parameter is invalid."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("celltally").setLevel(logging.INFO)
    try:
        result = function(
            spark or build_session(f"celltally {function.__name__}"), **options
        )
    except ReportsDisagree as error:
        log.error("%s", error)
        error.comparison.where("NOT agrees").show(truncate=False)
        return 1
    except ArchiveDamaged as error:
        log.error("%s", error)
        error.differences.show(truncate=False)
        return 1
    except ValueError as error:
        log.error("%s", error)
        return 2
    if save_to:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with jobs as commands and queries as subcommands of ``query``."""
    parser = argparse.ArgumentParser(
        prog="celltally", description="Jobs and queries on call detail records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _get_public_functions(commands):
        _add_command(subparsers.add_parser, function)
    query_parser = subparsers.add_parser(
        "query", help="Ask a question of the stored tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for function in (
        function
        for module in QUERY_MODULES
        for function in _get_public_functions(module)
    ):
        command_parser = _add_command(query_subparsers.add_parser, function)
        command_parser.add_argument(
            "--save-to", help="a new Parquet folder for all rows, in place of a preview"
        )
    return parser


def _get_public_functions(module: ModuleType) -> list[Callable]:
    return [
        value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    ]


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], function: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(function)
    command_parser = add_parser(
        function.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
    )
    command_parser.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        command_parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_build_argument_kwargs(parameter)
        )
    return command_parser


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(arg_type) is Sequence:
        kwargs["nargs"] = "+"
    if get_origin(arg_type) in (Sequence, UnionType):
        arg_type = get_args(arg_type)[0]
    return kwargs | {"type": _TYPE_PARSERS.get(arg_type, arg_type)}
