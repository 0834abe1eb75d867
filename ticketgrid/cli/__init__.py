"""Command-line interface with one subcommand per job. See ``python -m ticketgrid --help``."""

import json
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import ticketgrid
from ticketgrid.cli import collection, features, models, queries, readings, streams
from ticketgrid.runtime import get_spark_submit_session
from ticketgrid.sources.tables import MissingColumnsError


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="ticketgrid", description=ticketgrid.__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", dest="command", required=True)
    for module in (features, collection, readings, streams, models, queries):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print any metrics it reports as a single line of JSON."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark_submit_session(
        f"ticketgrid {args.command}"
    )
    try:
        result = args.run(spark, args)
    except MissingColumnsError as error:
        print(f"ticketgrid: {error}", file=sys.stderr)
        return 1
    if result is not None and result.figures:
        print(json.dumps(result.figures))
    return 0
