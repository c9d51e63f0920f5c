"""Command-line interface: ``python -m mostrador COMMAND FOLDER [options]``, with one command per query and job."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from mostrador.commands import discover_commands
from mostrador.session import build_session, get_local_mode_settings

_CONVERTERS = {"str": str, "int": int, "float": float, "date": date.fromisoformat}
_DIR_OPTION_HELP = {
    "data_dir": "folder with the sources",
    "output_dir": "folder for the stored results",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's options from its function signature."""
    parser = argparse.ArgumentParser(
        prog="mostrador", description="Retail analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, function)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="GIB",
            help="run on this machine with this much memory",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the result as a new Parquet dataset",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.set_defaults(function=function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result. Exits with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mostrador").setLevel(logging.INFO)
    settings = (
        get_local_mode_settings(os.cpu_count() or 1, args.local) if args.local else {}
    )
    settings.update(item.partition("=")[::2] for item in args.conf)
    spark = build_session(f"mostrador {args.command}", settings)
    _, *parameters = inspect.signature(args.function).parameters
    result_df = args.function(
        spark, **{name: getattr(args, name) for name in parameters}
    )
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    if args.show:
        result_df.show(args.show, truncate=False)


def _add_parameters(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        type_name = parameter.annotation.removesuffix(" | None")
        flag = "--" + parameter.name.replace("_", "-")
        required = parameter.default is parameter.empty
        if type_name == "bool":
            parser.add_argument(flag, action="store_true")
        elif required and parameter.kind is parameter.POSITIONAL_OR_KEYWORD:
            parser.add_argument(parameter.name, help=_DIR_OPTION_HELP[parameter.name])
        else:
            default = None if required else parameter.default
            help_text = _DIR_OPTION_HELP.get(parameter.name) or (
                None if default is None else "default: %(default).40s"
            )
            parser.add_argument(
                flag,
                type=_CONVERTERS[type_name],
                default=default,
                required=required,
                help=help_text,
            )
