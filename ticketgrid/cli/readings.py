"""Maintenance commands for stored readings."""

from argparse import Namespace

from pyspark.sql import SparkSession

from ticketgrid.cli.arguments import (
    LOAD_NAME_ARG,
    LOG_ARGS,
    OPTIONAL_OUTPUT_ARG,
    TABLE_OUTPUT_ARG,
    CommandGroup,
    arg,
    write_or_show,
)
from ticketgrid.operators.logs import decode_keys
from ticketgrid.plans import readings as jobs
from ticketgrid.results import JobResult
from ticketgrid.sources.loads import KeyedTable, open_reading_store

commands = CommandGroup()

_STORE = arg("store", "the keyed store")
_RAIN_RESPONSES = arg("rain_responses", "recorded rainfall answers")
_AIR_RESPONSES = arg("air_responses", "recorded PM2.5 answers")


@commands.taking(_RAIN_RESPONSES, _AIR_RESPONSES, TABLE_OUTPUT_ARG)
def quarantine_answers(spark: SparkSession, args: Namespace) -> JobResult:
    """Quarantine recorded responses that yield no readings, with the rejection reason."""
    return jobs.quarantine_responses(
        spark, args.rain_responses, args.air_responses, args.output
    )


@commands.taking(_RAIN_RESPONSES, TABLE_OUTPUT_ARG)
def rebuild_rain(spark: SparkSession, args: Namespace) -> JobResult:
    """Rebuild daily rainfall from all recorded responses."""
    return jobs.rebuild_rain(spark, args.rain_responses, args.output)


@commands.taking(_AIR_RESPONSES, TABLE_OUTPUT_ARG)
def rebuild_air(spark: SparkSession, args: Namespace) -> JobResult:
    """Rebuild daily mean PM2.5 from all recorded responses."""
    return jobs.rebuild_air(spark, args.air_responses, args.output)


@commands.taking(arg("rain_log", "daily rainfall, with swapped axes"), TABLE_OUTPUT_ARG)
def repair_rain_log(spark: SparkSession, args: Namespace) -> JobResult:
    """Copy the rain log for external consumers, correcting its swapped latitude and longitude."""
    return jobs.repair_rain_log(spark, args.rain_log, args.output)


@commands.taking(TABLE_OUTPUT_ARG, *LOG_ARGS)
def compact_logs(spark: SparkSession, args: Namespace) -> JobResult:
    """Compact both logs to the latest reading per metric, cell and date."""
    return jobs.compact_logs(spark, args.rain_log, args.air_log, args.output)


@commands.taking(_RAIN_RESPONSES, arg("log", "the folder of a Parquet rain log"))
def append_rain(spark: SparkSession, args: Namespace) -> JobResult:
    """Append new and revised rainfall readings to the log."""
    return jobs.append_new_rain(spark, args.rain_responses, args.log)


@commands.taking(
    _STORE,
    LOAD_NAME_ARG,
    *LOG_ARGS,
    arg("--cache", "keys and values for an empty store to start from"),
)
def upsert_logs(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert both logs into the keyed store with last-write-wins semantics."""
    return jobs.upsert_logs(
        spark, args.rain_log, args.air_log, args.store, args.load, args.cache
    )


@commands.taking(_STORE, OPTIONAL_OUTPUT_ARG)
def list_keys(spark: SparkSession, args: Namespace) -> None:
    """List the decoded keys and their values from the keyed store."""
    write_or_show(decode_keys(open_reading_store(spark, args.store).read()), args)


@commands.taking(arg("table", "the keyed store, or any other table that takes upserts"))
def compact_store(spark: SparkSession, args: Namespace) -> None:
    """Compact all loads of a keyed table into one to speed up reads. Stop its writers first."""
    table = KeyedTable.at(spark, args.table)
    if table is None:
        raise SystemExit(f"{args.table} holds no keyed table")
    table.compact()
