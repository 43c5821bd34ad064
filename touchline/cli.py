"""The command line: list the jobs, or run one."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from touchline.plans import (
    audits,
    estimates,
    evaluation,
    features,
    feeds,
    ingest,
    releases,
    reports,
    scoring,
    scouts,
    study,
    training,
    tuning,
)
from touchline.session import build_session
from touchline.sources.store import write_table
from touchline.streaming import arrivals, monitors, pairing, players

_PREPARATION_MODULES = (ingest, features, feeds, reports, audits, scouts, estimates)
_MODELLING_MODULES = (training, tuning, evaluation, scoring, releases, study)
_STREAMING_MODULES = (arrivals, players, pairing, monitors)
_MODULES = (*_PREPARATION_MODULES, *_MODELLING_MODULES, *_STREAMING_MODULES)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """The public functions from just a session and the input folder to a DataFrame, by name."""

    def required(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and required(function) == ["spark", "data_dir"]
        if inspect.signature(function).return_annotation is DataFrame
    }


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the job that the arguments name, and print the start of its result."""
    available = discover_jobs(modules)
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in available.items():
        purpose = inspect.getdoc(job).replace("``", "")
        summary = purpose.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=purpose)
        command.add_argument("input", help="the folder of the input tables")
        command.add_argument(
            "--output", help="the folder for the job's tables, models and result"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
    options = parser.parse_args(arguments)

    job = available[options.job]
    stores = "output_dir" in inspect.signature(job).parameters
    result = job(
        build_session(),
        options.input,
        **{"output_dir": options.output} if stores else {},
    )
    if options.output:
        result = write_table(result, f"{options.output}/results/{options.job}")
    result.show(options.show)
