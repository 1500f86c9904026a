"""Command-line interface: one subcommand per corpus job, with the job's parameters as options."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gantryflow.llm import jobs
from gantryflow.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser("gantryflow.llm", description=jobs.__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(name), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    spark = SparkSession.getActiveSession() or build_session(
        f"corpus {job.__name__}", master
    )
    job(spark, **options)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{_to_kebab_case(parameter.name)}"
    arg_type = parameter.annotation
    if parameter.default is parameter.empty:
        subparser.add_argument(flag, type=arg_type, required=True)
    else:
        default = parameter.default
        subparser.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
