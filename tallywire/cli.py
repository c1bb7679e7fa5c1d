"""Command-line interface: ``python -m tallywire <job> <inputs> [--option value ...]``.

Each job's options are generated from its keyword-only parameters, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallywire import plans, streaming
from tallywire.plans.outputs import override_with_outputs
from tallywire.session import build_session
from tallywire.sources.tables import Tables

type Job = Callable[..., DataFrame]

_OPTION_TYPES = {"int": int, "float": float}


def discover_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs by name: functions whose first parameters are ``spark`` and ``inputs``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "inputs"]
                if has_job_signature and function.__module__ == module_info.name:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("inputs", help="the folder that holds the input tables")
    parser.add_argument(
        "--after",
        metavar="DIR",
        help="read the topic, lake and KPIs that other jobs wrote there",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_OPTION_TYPES.get(parameter.annotation, str),
                nargs="*" if "Sequence" in parameter.annotation else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tallywire", description="Network performance jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=docstring.partition("\n")[0], description=docstring
            ),
            job,
        )
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallywire").setLevel(logging.INFO)
    spark = build_session(f"tallywire {name}")
    tables = Tables(spark, options.pop("inputs"))
    upstream_dir = options.pop("after")
    result_df = jobs[name](
        spark,
        override_with_outputs(tables, upstream_dir) if upstream_dir else tables,
        **options,
    )
    if num_rows:
        result_df.show(num_rows, truncate=False)
