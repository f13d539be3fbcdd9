"""Command-line interface that exposes each built-in job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from scoreframe.learning.boosting import MAX_ROUNDS, BoostingSettings
from scoreframe.learning.validation import Protocol
from scoreframe.queries import (
    history,
    matrices,
    metrics,
    models,
    ongoing,
    quality,
    requests,
    sampling,
    scoring,
    uploads,
)
from scoreframe.runtime import start_session

_JOB_MODULES = (
    scoring,
    models,
    history,
    matrices,
    quality,
    sampling,
    metrics,
    uploads,
    requests,
    ongoing,
)

# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    "Sequence[str]": {"nargs": "*"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    if "round_limit" in options:
        options["protocol"] = Protocol(
            BoostingSettings(round_limit=options.pop("round_limit"))
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scoreframe").setLevel(logging.INFO)
    job(start_session(), **options).show(num_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="scoreframe", description="Credit-risk scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _discover_jobs():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
        subparser.set_defaults(job=job)
    return parser


def _discover_jobs() -> list[Callable[..., DataFrame]]:
    return [
        function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "protocol":
        help_text = f"the most boosting rounds; 10 is enough to try things out (default: {MAX_ROUNDS})"
        subparser.add_argument(
            "--round-limit", type=int, default=MAX_ROUNDS, help=help_text
        )
        return
    type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")]
    default_kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
    )
