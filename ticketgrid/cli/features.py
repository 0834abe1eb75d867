"""Commands that clean tickets and write the feature table."""

from argparse import Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from ticketgrid.cli.arguments import (
    CLEAN_TICKETS_ARG,
    CLEANING_ARGS,
    CONTEXT_ARGS,
    CSV_OUTPUT_ARGS,
    ENRICHMENT_ARGS,
    LOAD_NAME_ARG,
    RAW_TICKETS_ARG,
    CommandGroup,
    arg,
    build_cleaning_config,
    build_context,
    build_enrichment_options,
)
from ticketgrid.plans import cleaning, features
from ticketgrid.results import JobResult
from ticketgrid.schemas import TICKETS
from ticketgrid.sources.tables import read_table

commands = CommandGroup()

_DELIVERIES = arg(
    "deliveries", "a folder of ticket CSV files, or a table with one file per row"
)
_QUARANTINE = arg(
    "--quarantine", "the table to overwrite with malformed records", required=True
)
_TABLE = arg("table", "the stored feature table")


@commands.taking(
    _DELIVERIES, arg("output", "the raw ticket table to overwrite"), _QUARANTINE
)
def ingest(spark: SparkSession, args: Namespace) -> JobResult:
    """Ingest ticket export files into a typed raw table."""
    return cleaning.ingest_exports(spark, args.deliveries, args.output, args.quarantine)


@commands.taking(
    RAW_TICKETS_ARG,
    *CSV_OUTPUT_ARGS,
    *CLEANING_ARGS,
    arg("--wide", "keep every source column but the photos", action="store_true"),
    arg(
        "--line-by-line",
        "take each physical line of a CSV input as a row",
        action="store_true",
    ),
    arg("--rejected", "a table to overwrite with the dropped tickets and why"),
)
def clean(spark: SparkSession, args: Namespace) -> JobResult:
    """Validate raw tickets and write the clean table."""
    tickets = args.tickets
    config = build_cleaning_config(spark, args)
    if args.line_by_line:
        tickets = read_table(spark, tickets, replace(TICKETS, free_text=False))
    if args.rejected:
        cleaning.quarantine_tickets(spark, tickets, args.rejected, *config)
    return cleaning.clean_tickets(
        spark,
        tickets,
        args.output,
        *config,
        wide=args.wide,
        single_file=args.single_file,
    )


@commands.taking(_DELIVERIES, *CSV_OUTPUT_ARGS, _QUARANTINE, *CLEANING_ARGS)
def clean_exports(spark: SparkSession, args: Namespace) -> JobResult:
    """Ingest ticket export files and write the clean table in one run."""
    paths = (args.deliveries, args.output, args.quarantine)
    config = build_cleaning_config(spark, args)
    return cleaning.clean_exports(spark, *paths, *config, single_file=args.single_file)


@commands.taking(
    RAW_TICKETS_ARG,
    arg("table", "the table of current tickets"),
    LOAD_NAME_ARG,
    *CLEANING_ARGS,
)
def merge_tickets(spark: SparkSession, args: Namespace) -> JobResult:
    """Merge duplicate, corrected and late-arriving raw tickets into one clean row per ticket."""
    config = build_cleaning_config(spark, args)
    return cleaning.merge_tickets(spark, args.tickets, args.table, args.load, *config)


@commands.taking(CLEAN_TICKETS_ARG, *CSV_OUTPUT_ARGS, *CONTEXT_ARGS, *ENRICHMENT_ARGS)
def enrich(spark: SparkSession, args: Namespace) -> JobResult:
    """Enrich clean tickets with a holiday flag, trailing rainfall and same-day PM2.5."""
    context = build_context(args)
    options = build_enrichment_options(args)
    return features.enrich_tickets(
        spark, args.tickets, context, args.output, options, single_file=args.single_file
    )


@commands.taking(
    RAW_TICKETS_ARG, *CSV_OUTPUT_ARGS, *CONTEXT_ARGS, *CLEANING_ARGS, *ENRICHMENT_ARGS
)
def build_features(spark: SparkSession, args: Namespace) -> JobResult:
    """Clean and enrich raw tickets in one run."""
    config = *build_cleaning_config(spark, args), build_enrichment_options(args)
    return features.build_features(
        spark,
        args.tickets,
        build_context(args),
        args.output,
        *config,
        single_file=args.single_file,
    )


@commands.taking(
    CLEAN_TICKETS_ARG,
    _TABLE,
    *CONTEXT_ARGS,
    arg(
        "--by-month",
        "lay it out for rebuild-month, not for merge-late",
        action="store_true",
    ),
)
def store_features(spark: SparkSession, args: Namespace) -> JobResult:
    """Write a Parquet feature table that supports incremental updates."""
    write_features = (
        features.store_features_by_month if args.by_month else features.store_features
    )
    return write_features(spark, args.tickets, build_context(args), args.table)


@commands.taking(
    CLEAN_TICKETS_ARG,
    _TABLE,
    arg(
        "since", "log rows appended from this day on are late", type=date.fromisoformat
    ),
    LOAD_NAME_ARG,
    *CONTEXT_ARGS,
)
def merge_late(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert the feature rows affected by late-arriving or revised readings."""
    return features.merge_late_readings(
        spark, args.tickets, build_context(args), args.table, args.since, args.load
    )


@commands.taking(
    CLEAN_TICKETS_ARG, _TABLE, arg("month", "written yyyy-MM"), *CONTEXT_ARGS
)
def rebuild_month(spark: SparkSession, args: Namespace) -> JobResult:
    """Overwrite one partition of a feature table partitioned by month."""
    return features.rebuild_month(
        spark, args.tickets, build_context(args), args.table, args.month
    )
