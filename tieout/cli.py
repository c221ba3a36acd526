"""Command-line interface: run ``python -m tieout <command> <source> [options]``, or use ``spark-submit``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from tieout.runtime.commands import COMMANDS
from tieout.runtime.session import build_session
from tieout.sources.warehouse import Release, get_current_release

COMMAND_PACKAGES = (
    "investigations",
    "jobs",
    "learning",
    "plans",
    "quality",
    "reports",
    "streaming",
)


def discover_commands() -> dict[str, Callable]:
    """Return all commands keyed by name. Commands are registered as a side effect of importing their modules."""
    for package in (
        importlib.import_module(f"tieout.{name}") for name in COMMAND_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(COMMANDS.items()))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and an option for each parameter after ``spark`` and ``source``."""
    parser = argparse.ArgumentParser(
        prog="tieout", description="Tie billing ledgers to their control totals."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in discover_commands().items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("source", help="the folder of input tables")
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            help="rows to print without --output (default: 50)",
        )
    return parser


def _print_outputs(release: Release) -> None:
    print(f"release {release.number} of {release.warehouse.root.path} holds:")
    for name in sorted(release.tables):
        locations = release.locations(name)
        print(
            f"  {name}: {locations[0] if len(locations) == 1 else f'{len(locations)} folders'}"
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if any result row has ``published`` set to false, so schedulers can react."""
    arguments = vars(build_parser().parse_args(argv))
    command_name, output_path, num_rows = (
        arguments.pop(key) for key in ("command", "output", "show")
    )
    spark = build_session(f"tieout {command_name}")
    result_df = COMMANDS[command_name](spark, **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)
    if arguments.get("dest"):
        _print_outputs(get_current_release(spark, arguments["dest"]))
    return int(
        "published" in result_df.columns
        and not result_df.filter("NOT published").isEmpty()
    )
