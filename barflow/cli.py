"""Command-line interface: ``python -m barflow JOB --data DIR [--out DIR] [--set NAME=VALUE ...]``."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barflow import plans
from barflow.session import build_session
from barflow.sources.tables import MissingInputError, SchemaMismatchError

Jobs = Mapping[str, Callable[..., DataFrame]]


def jobs() -> Jobs:
    """Return all jobs by name. Each module of ``barflow.plans`` lists its jobs in ``__all__``."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = map(importlib.import_module, module_names)
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def main(
    argv: Sequence[str] | None = None,
    available_jobs: Jobs | None = None,
    program: str = "barflow",
) -> None:
    """Parse the arguments and run the selected job. ``available_jobs`` defaults to ``jobs()``."""
    parser = _parser(available_jobs or jobs(), program)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)

    options = dict(args.set)
    if "out_dir" in inspect.signature(args.run).parameters:
        options["out_dir"] = args.out
    try:
        result = args.run(spark, args.data, **options)
    except (MissingInputError, SchemaMismatchError) as error:
        parser.exit(1, f"{args.job}: {error}\n")
    if args.result:
        result.write.parquet(args.result)
        result = spark.read.parquet(args.result)
    result.show(truncate=False)


def _parser(available_jobs: Jobs, program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job and show the start of its result."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in available_jobs.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(run=job)
        command.add_argument("--data", required=True, help="the folder of input tables")
        if "out_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--out",
                required=True,
                help="the folder for the job's tables, models and reports",
            )
        command.add_argument(
            "--result", help="a new folder to write the whole result to, as Parquet"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit supplies it"
        )
        command.add_argument(
            "--set",
            type=_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="an argument of the job",
        )
    return parser


def _option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value
