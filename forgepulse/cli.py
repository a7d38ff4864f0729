"""Command-line interface: ``python -m forgepulse JOB DATA_DIR [options]``.

Each public function in the job modules becomes a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from forgepulse.config import CONSOLE_ROWS
from forgepulse.plans import (
    analysis,
    collector,
    models,
    quality,
    serving,
    steps,
    streams,
    trends,
    upkeep,
    vocabulary,
)
from forgepulse.session import build_session, local_settings

JOB_MODULES = (
    collector,
    analysis,
    vocabulary,
    serving,
    streams,
    upkeep,
    quality,
    trends,
    models,
    steps,
)
VALUE_PARSERS = {int: int, date: date.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and name[0] != "_"
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif get_origin(annotation) is Sequence:
        value_parser = VALUE_PARSERS.get(get_args(annotation)[0], str)
        subparser.add_argument(
            flag, type=value_parser, nargs="+", default=parameter.default
        )
    else:
        subparser.add_argument(
            flag, type=VALUE_PARSERS.get(annotation, str), default=parameter.default
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="forgepulse")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--local", metavar="CORES", type=int, help="run on this machine"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job and either write its result as Parquet or print the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job, output_path, cores = (options.pop(name) for name in ("job", "save", "local"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forgepulse").setLevel(logging.INFO)
    spark = build_session(
        f"forgepulse {job.__name__}", local_settings(cores) if cores else None
    )
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(CONSOLE_ROWS, truncate=80)
