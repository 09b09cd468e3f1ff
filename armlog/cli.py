"""Command-line interface that exposes each job as a subcommand and its parameters as options.

A job is any public function with the signature ``(spark, source, ...)`` in the packages below.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from armlog.session import create_local_session
from armlog.sources.tables import SOURCE_CONFIG_KEY, get_configured_source

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("armlog.jobs", "armlog.reports", "armlog.models", "armlog.streaming")


def all_jobs() -> dict[str, Job]:
    """Discover all jobs in the library and return them keyed by name."""
    modules = (
        import_module(module.name)
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and either print its result or save it as Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job, source, cores, save_path, n_rows = map(
        options.pop, ("job", "source", "local", "save", "show")
    )
    spark = create_local_session(cores) if cores else SparkSession.builder.getOrCreate()
    result_df = job(spark, source or get_configured_source(spark), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(n_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source", help=f"a folder or a JDBC URL; by default {SOURCE_CONFIG_KEY}"
    )
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result as a new Parquet table"
    )
    common.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="result rows to print"
    )
    parser = argparse.ArgumentParser(
        prog="armlog", description="Datasets from experiment logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    # Require an output directory; otherwise the job's output would be lost when the command exits.
    if parameter.default is parameter.empty or parameter.name == "output":
        return {"required": True}
    if parameter.annotation is bool:
        return {"action": "store_true"}
    options = {"default": parameter.default, "help": "by default %(default)s"}
    if get_origin(parameter.annotation) is Sequence:
        return options | {"nargs": "*"}
    annotated_types = (parameter.annotation, *get_args(parameter.annotation))
    return options | {
        "type": next(
            (arg_type for arg_type in (int, float) if arg_type in annotated_types), str
        )
    }
