"""Run any job from the command line: ``python -m starcast JOB PATH ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from starcast.plans import (
    archive,
    diagnostics,
    effects,
    exploration,
    features,
    history,
    learners,
    live,
    maintenance,
    quality,
    selection,
    serving,
    splitting,
    study,
    tuning,
)
from starcast.session import build_session
from starcast.storage.files import write_table

JOB_MODULES = (
    study,
    archive,
    quality,
    splitting,
    features,
    history,
    exploration,
    effects,
    selection,
    tuning,
    diagnostics,
    learners,
    serving,
    maintenance,
    live,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that have a ``spark`` parameter, keyed by name."""
    module_functions = (
        function
        for module in modules
        for function in vars(module).values()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    )
    public_functions = (
        function
        for function in module_functions
        if not function.__name__.startswith("_")
    )
    return {
        job.__name__: job
        for job in public_functions
        if "spark" in inspect.signature(job).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                _add_option(
                    subparser, parameter.name.replace("_", "-"), parameter.default
                )
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an optional argument whose type is inferred from its default value."""
    if isinstance(default, tuple):
        parser.add_argument(
            f"--{name}", default=default, type=type(default[0]), nargs="+"
        )
    else:
        parser.add_argument(
            f"--{name}", default=default, type=str if default is None else type(default)
        )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    args = vars(build_parser(modules).parse_args(argv))
    master, output_path, num_rows, job_name = (
        args.pop(option) for option in ("master", "save", "show", "job")
    )
    result_df = discover_jobs(modules)[job_name](build_session(master), **args)
    (write_table(result_df, output_path) if output_path else result_df).show(
        num_rows, truncate=40
    )


if __name__ == "__main__":
    main()
