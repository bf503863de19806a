"""Run the jobs from the command line.

The exit status is 0 on success, 1 if a check or gate fails, and 2 for invalid settings.
"""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starstream.cli.commands import COMMANDS
from starstream.cli.options import CommandContext
from starstream.queries.catalog import all_queries
from starstream.session import build_session
from starstream.sources import files


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starstream", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    handler, _ = COMMANDS[args.command]
    try:
        report = (
            handler(
                CommandContext(SparkSession.getActiveSession() or build_session(), args)
            )
            or {}
        )
    except ValueError as error:
        print(f"starstream {args.command}: {error}", file=sys.stderr)
        return 2
    if report:
        print(files.to_json(report))
    return 1 if report.get("status") == "failed" else 0
