"""Command-line interface. Arguments and help text are generated from each command's signature and docstring."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from typing import get_origin

from pyspark.sql import SparkSession

from ratingflow.commands import COMMANDS
from ratingflow.errors import InputError
from ratingflow.session import build_session
from ratingflow.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its report as JSON, and return the exit code (0 on success, 1 on failure)."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratingflow").setLevel(logging.INFO)
    command = options["command"]
    try:
        spark = spark or build_session(
            f"ratingflow {command.__name__}", options["master"]
        )
        with scratch_scope(spark):
            result = command(spark, **_build_command_kwargs(command, options))
    except InputError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("%s failed", command.__name__)
        return 1
    print(json.dumps(result.report))
    return 1 if result.error else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratingflow", description="Restaurant rating jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=help_text.splitlines()[0],
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name,
                    nargs="+" if get_origin(parameter.annotation) is list else None,
                )
            elif is_dataclass(parameter.default):
                for name, default in asdict(parameter.default).items():
                    _add_option(subparser, name, default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(command).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": len(default)}
    else:
        kwargs = {"type": str if default is None else type(default)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_command_kwargs(command: Callable, options: dict) -> dict:
    """Map parsed options to command arguments, rebuilding settings dataclasses from their flattened fields."""
    kwargs = {}
    for parameter in _get_command_parameters(command):
        if is_dataclass(settings := parameter.default):
            overrides = {
                name: type(default)(options[name])
                for name, default in asdict(settings).items()
            }
            kwargs[parameter.name] = replace(settings, **overrides)
        else:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs
