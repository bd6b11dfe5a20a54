"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Any, Union, get_args, get_origin

from pyspark.sql import SparkSession

import playatlas
from playatlas.jobs import Job, all_jobs
from playatlas.plans import charts
from playatlas.session import build_session, local_session
from playatlas.sources.scratch import clear_scratch
from playatlas.sources.tables import Table


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if get_origin(annotation) in (Union, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_args(annotation):
        return {"nargs": "*", "type": get_args(annotation)[0]}
    return {"type": date.fromisoformat if annotation is date else annotation}


def build_parser(
    jobs: Mapping[str, Job] | None = None, package: ModuleType = playatlas
) -> argparse.ArgumentParser:
    """Build the argument parser for a package. Defaults to all game store jobs."""
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder with the input tables and landed files"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            options = _argparse_options(parameter.annotation)
            if parameter.name == "out_dir" and not job.__module__.startswith(
                charts.__name__
            ):
                # Without an output directory, the job would write to scratch space, which is cleared on exit.
                subparser.add_argument(
                    flag, required=True, help="the folder to write to"
                )
            else:
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options
                )
        run_group = subparser.add_argument_group("running")
        run_group.add_argument(
            "--save-to",
            metavar="LOCATION",
            help="write the job's result as a table there",
        )
        run_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: 20",
        )
        run_group.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine instead of as submitted",
        )
        run_group.add_argument(
            "--memory", default="4g", help="memory for a local run; default: 4g"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed command-line arguments."""
    parameters = inspect.signature(args.job).parameters
    result_df = args.job(
        spark,
        **{name: value for name, value in vars(args).items() if name in parameters}
    )
    if args.save_to:
        result_df = Table(spark, args.save_to).replace(result_df)
    if args.show:
        result_df.show(args.show)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job in its own Spark session, then clear the session's scratch space."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(playatlas.__name__).setLevel(logging.INFO)
    with (
        local_session(args.local, args.memory) if args.local else build_session()
    ) as spark:
        try:
            run(spark, args)
        finally:
            clear_scratch(spark)
