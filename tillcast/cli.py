"""Command-line interface: ``python -m tillcast JOB DATA_DIR [options]``.

A job's keyword-only parameters become options. Dataclass parameters expand to one per field.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import UnionType

from pyspark.sql import SparkSession

from tillcast.jobs import JOBS


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    parser = build_parser(jobs)
    arguments = vars(parser.parse_args(argv))
    job = jobs[arguments["job"]]
    try:
        options = get_job_options(job, arguments)
    except TypeError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"tillcast {arguments['job']}").getOrCreate()
    result = job(spark, arguments["data_dir"], **options)
    if arguments["save"]:
        result.write.parquet(arguments["save"])
    else:
        result.show()


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast",
        description="Run a job on Spark. @FILE reads arguments from a file, one "
        "per line, which keeps passwords off the command line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new table"
        )
        _add_options(subparser, job)
    return parser


def get_job_options(
    job: Callable, arguments: Mapping[str, object]
) -> dict[str, object]:
    """Build a job's keyword arguments from CLI arguments. Omitted options keep their defaults."""
    options = {}
    for name, option_type, _ in _inspect_options(job):
        if dataclasses.is_dataclass(option_type):
            if fields := get_job_options(option_type, arguments):
                options[name] = option_type(**fields)
        elif name in arguments:
            container = {Mapping: dict, tuple: tuple}.get(
                typing.get_origin(option_type)
            )
            options[name] = container(arguments[name]) if container else arguments[name]
    return options


def _inspect_options(function: Callable) -> list[tuple[str, type, object]]:
    """Return each option's name, type and default. Union types resolve to their first member."""
    options = []
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.kind == parameter.KEYWORD_ONLY or dataclasses.is_dataclass(
            function
        ):
            option_type = parameter.annotation
            option_type = (
                typing.get_args(option_type)[0]
                if isinstance(option_type, UnionType)
                else option_type
            )
            options.append((name, option_type, parameter.default))
    return options


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, option_type, default in _inspect_options(function):
        if dataclasses.is_dataclass(option_type):
            _add_options(parser, option_type)
            continue
        origin = typing.get_origin(option_type)
        type_args = typing.get_args(option_type)
        if option_type is bool:
            kwargs = {"action": "store_true"}
        elif origin is typing.Literal:
            kwargs = {"choices": type_args}
        elif origin is Mapping:
            kwargs = {
                "nargs": "+",
                "type": lambda pair: pair.split("=", 1),
                "metavar": "KEY=VALUE",
            }
        elif origin:
            kwargs = {
                "nargs": len(type_args) if origin is tuple else "+",
                "type": type_args[0],
            }
        else:
            kwargs = {"type": option_type}
        help_text = (
            f"default: {default}"
            if isinstance(default, str | int | float | tuple)
            else None
        )
        flag = "--" + name.replace("_", "-")
        parser.add_argument(flag, default=argparse.SUPPRESS, help=help_text, **kwargs)
