"""Command-line interface for running jobs: ``python -m shelfwise <job> <data_dir> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from shelfwise.plans import (
    evaluation,
    imports,
    insights,
    live,
    loading,
    modeling,
    neighborhoods,
    preparation,
    profiling,
    serving,
    structure,
)
from shelfwise.session import build_session
from shelfwise.sources.scratch import scratch_scope
from shelfwise.sources.store import Store

JOB_MODULES = (
    imports,
    loading,
    profiling,
    preparation,
    modeling,
    serving,
    evaluation,
    neighborhoods,
    insights,
    structure,
    live,
)

_OPTION_TYPES = {int: int, datetime: datetime.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Run a Shelfwise job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="where the input lies")
        subparser.add_argument(
            "--output-dir", help="where to save; a rerun replaces the output"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            elif parameter.name != "output_dir":
                option_type = _OPTION_TYPES.get(parameter.annotation, str)
                subparser.add_argument(
                    flag, type=option_type, default=parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job. If it saves nothing itself, ``--output-dir`` saves its result by its name."""
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("job")
    n_rows_to_show = options.pop("show")
    job = discover_jobs(modules)[name]
    writes_own_output = "output_dir" in inspect.signature(job).parameters
    output_dir = None if writes_own_output else options.pop("output_dir")

    spark = build_session(f"shelfwise {name}")
    with scratch_scope():
        result = job(spark, **options)
        if output_dir:
            result = Store(spark, output_dir).publish_table(name, result)
        result.show(n_rows_to_show, truncate=40)
