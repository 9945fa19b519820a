"""Run any job from the command line: ``python -m junctura <job> <input folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from junctura import plans
from junctura.config import Box
from junctura.session import build_session
from junctura.sources.warehouse import publish_table

# Option parsers, keyed by the job parameter's type annotation. Other types are parsed as JSON.
_ARG_PARSERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "str | None": str,
    "float": float,
    "Box": lambda text: Box(*map(float, text.split(","))),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``junctura.plans`` that start from a session, by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _add_job_subparsers(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
) -> None:
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input", help="the folder of the input tables or files")
        subparser.add_argument("--output", help="where to store the result")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            if param.annotation == "bool":
                subparser.add_argument(flag, action="store_true")
            elif param.name != "output":
                is_required = param.default is param.empty
                subparser.add_argument(
                    flag,
                    type=_ARG_PARSERS.get(param.annotation, json.loads),
                    required=is_required,
                    default=param.default,
                    help=None if is_required else "default: %(default)s",
                )


def run_job(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Run a job and show its first rows. Unless the job handles ``--output``, publish there under the job's name."""
    _add_job_subparsers(parser, jobs)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("input")
    job = jobs[name]
    output = (
        None if "output" in inspect.signature(job).parameters else options.pop("output")
    )
    result = job(build_session(), input_dir, **options)
    (publish_table(result, output, name) if output else result).show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        argparse.ArgumentParser(
            "junctura", description="Street-network and boundary jobs on Spark."
        ),
        discover_jobs(),
        argv,
    )
