"""Commands that stream Parquet files from an input directory."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from ticketgrid.cli.arguments import (
    CLEANING_ARGS,
    CONTEXT_ARGS,
    TRIGGER_INTERVAL_ARG,
    JOB_FOLDER_ARG,
    TOPIC_ARG,
    CommandGroup,
    arg,
    build_cleaning_config,
    build_context,
)
from ticketgrid.schemas import AIR_LOG, RAIN_LOG, STAGED_TICKETS, TICKETS, DatasetSchema
from ticketgrid.sources.tables import read_stream
from ticketgrid.sources.topics import open_topic
from ticketgrid.streaming import matching, readings, tickets

commands = CommandGroup()

_STREAM = [
    arg("arrivals", "the folder into which Parquet files arrive"),
    JOB_FOLDER_ARG,
    arg("--files-per-batch", "the most files to take in one micro-batch", type=int),
    TRIGGER_INTERVAL_ARG,
]


def _read_input_stream(
    spark: SparkSession, args: Namespace, schema: DatasetSchema
) -> DataFrame:
    return read_stream(spark, args.arrivals, schema, args.files_per_batch)


@commands.taking(*_STREAM, *CLEANING_ARGS)
def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw tickets as they arrive."""
    raw_df = _read_input_stream(spark, args, TICKETS)
    tickets.start_cleaning(
        raw_df, args.folder, *build_cleaning_config(spark, args), args.every
    ).finish()


@commands.taking(*_STREAM, TOPIC_ARG)
def stream_new_cells(spark: SparkSession, args: Namespace) -> None:
    """Publish a cell when its first clean ticket arrives."""
    clean_df = _read_input_stream(spark, args, STAGED_TICKETS)
    topic = open_topic(args.topic)
    tickets.start_publishing_new_cells(
        clean_df, topic, args.folder, args.every
    ).finish()


@commands.taking(*_STREAM, *CONTEXT_ARGS)
def stream_enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich clean tickets as they arrive."""
    clean_df = _read_input_stream(spark, args, STAGED_TICKETS)
    context = build_context(args).read(spark)
    tickets.start_enriching(clean_df, *context, args.folder, every=args.every).finish()


@commands.taking(*_STREAM)
def stream_weekly_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts of clean tickets per district, week and tag."""
    clean_df = _read_input_stream(spark, args, STAGED_TICKETS)
    tickets.start_weekly_tag_counts(clean_df, args.folder, args.every).finish()


@commands.taking(*_STREAM)
def stream_latest_air(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming PM2.5 log rows into a keyed store."""
    readings.start_latest_air(
        _read_input_stream(spark, args, AIR_LOG), args.folder, args.every
    ).finish()


@commands.taking(*_STREAM)
def stream_trailing_rain(spark: SparkSession, args: Namespace) -> None:
    """Update trailing means from incoming rain log rows."""
    rain_log_df = _read_input_stream(spark, args, RAIN_LOG)
    readings.start_trailing_rain(rain_log_df, args.folder, every=args.every).finish()


@commands.taking(
    *_STREAM, arg("--air-log", "the folder of arriving PM2.5 rows", required=True)
)
def stream_match_air(spark: SparkSession, args: Namespace) -> None:
    """Join the clean ticket stream with the PM2.5 reading stream."""
    stream_options = {"files_per_batch": args.files_per_batch, "every": args.every}
    matching.start_ticket_air_join(
        spark, args.arrivals, args.air_log, args.folder, **stream_options
    ).finish()
