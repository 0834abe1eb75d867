"""Command that runs a named query against a data directory."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from ticketgrid.cli.arguments import (
    OPTIONAL_OUTPUT_ARG,
    CommandGroup,
    arg,
    write_or_show,
)
from ticketgrid.queries import analysis, collection, enrichment, readings, streams

commands = CommandGroup()

QUERIES = {
    name: function
    for module in (enrichment, collection, readings, streams, analysis)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@commands.taking(
    arg("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="name"),
    arg("data_dir", "a folder with one NAME.parquet per dataset"),
    OPTIONAL_OUTPUT_ARG,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report, model or job against a data directory."""
    write_or_show(QUERIES[args.name](spark, args.data_dir), args)
