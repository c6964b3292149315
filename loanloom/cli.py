"""Command-line interface: `python -m loanloom JOB DATA_DIR [options]`."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from types import NoneType
from typing import Literal, get_args, get_origin

from loanloom.jobs import Job, discover_jobs
from loanloom.plans.runs.daily import FeedMissing
from loanloom.quality.gate import GateBlocked
from loanloom.session import start_session

logger = logging.getLogger("loanloom")

# Lets a scheduler distinguish non-retryable data errors from crashes.
EXIT_BLOCKED = 3

_PARSERS = {dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat}


def _get_argparse_kwargs(annotation) -> dict:
    """Return the `add_argument` keyword arguments for a type annotation."""
    type_args = get_args(annotation)
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if NoneType in type_args:
        return _get_argparse_kwargs(type_args[0])
    if get_origin(annotation) is Literal:
        return {"choices": type_args}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    return {"type": _PARSERS.get(annotation, annotation)}


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="the folder of input tables")
    subparser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is not parameter.empty:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(parameter.annotation),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its optional parameters as options."""
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Run a warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or write its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = job(start_session(f"loanloom {job.__name__}"), **options)
    except (FeedMissing, GateBlocked) as error:
        logger.error("%s", error)
        return EXIT_BLOCKED
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
    return 0
