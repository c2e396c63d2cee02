"""Run one job on a folder of input tables, and show the first rows of its result.

A job that writes no tables of its own has its result stored as the table `result`.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from barcast.jobs import COMMANDS
from barcast.ml.epochs import TrainingSettings
from barcast.session import build_session
from barcast.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name, data_dir, output = (
        options.pop(key) for key in ("job", "input", "output")
    )
    parameters = inspect.signature(COMMANDS[job_name]).parameters
    if "output" in parameters:
        options["output"] = output
    if "settings" in parameters:
        overrides = {
            field.name: options.pop(field.name) for field in fields(TrainingSettings)
        }
        options["settings"] = replace(parameters["settings"].default, **overrides)

    spark = build_session(f"barcast {job_name}")
    result_df = COMMANDS[job_name](spark, data_dir, **options)
    if "output" not in parameters:
        result_df = Workspace(spark, output).write("result", result_df)
    result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("--input", required=True, help="folder to read from")
        subparser.add_argument("--output", required=True, help="folder to write to")
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose the job's scalar keyword arguments and training settings as CLI options."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    if "models" in defaults:
        parser.add_argument(
            "--models", help="folder of stored networks (default: the input)"
        )
    if settings := defaults.get("settings"):
        defaults |= vars(settings) | {"epochs": settings.epochs or 0}
        parser.add_argument(
            "--hidden",
            type=_parse_layer_widths,
            default=settings.layout,
            help="%(default)s",
        )
    for name, default in defaults.items():
        if isinstance(default, (int, float, str)):
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag, type=type(default), default=default, help="%(default)s"
            )


def _parse_layer_widths(layout: str) -> tuple[int, ...]:
    return tuple(map(int, layout.split("-")))
