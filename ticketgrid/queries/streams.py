"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from ticketgrid.operators.cells import decode_messages
from ticketgrid.queries.inputs import allowed_tags, context, load_stream, table_path
from ticketgrid.runtime import new_scratch_path
from ticketgrid.schemas import AIR_LOG, RAIN_LOG, STAGED_TICKETS, TICKETS
from ticketgrid.sources.csv_files import stringify_arrays
from ticketgrid.sources.topics import FolderTopic
from ticketgrid.streaming import matching, readings, tickets


def stream_clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw tickets as they arrive."""
    raw_tickets = load_stream(spark, data_dir, TICKETS)
    work_dir = new_scratch_path(spark, "clean")
    job = tickets.start_cleaning(raw_tickets, work_dir, allowed_tags(spark, data_dir))
    return stringify_arrays(job.finish())


def stream_new_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each cell once, when its first ticket arrives, and return the decoded messages."""
    clean_tickets = load_stream(spark, data_dir, STAGED_TICKETS)
    work_dir = new_scratch_path(spark, "new-cells")
    job = tickets.start_publishing_new_cells(
        clean_tickets, FolderTopic(f"{work_dir}/topic"), work_dir
    )
    return decode_messages(job.finish()).select("lat", "lon", "value")


def stream_enrich_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean tickets as they arrive, using the stored calendar and readings."""
    clean_tickets = load_stream(spark, data_dir, STAGED_TICKETS)
    work_dir = new_scratch_path(spark, "enrich")
    job = tickets.start_enriching(
        clean_tickets, *context(data_dir).read(spark), work_dir
    )
    return stringify_arrays(job.finish())


def stream_weekly_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running ticket counts per district, week and tag."""
    clean_tickets = load_stream(spark, data_dir, STAGED_TICKETS)
    work_dir = new_scratch_path(spark, "weekly")
    return tickets.start_weekly_tag_counts(clean_tickets, work_dir).finish()


def stream_latest_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest daily PM2.5 into a keyed store, handling out-of-order or duplicate rows."""
    air_log = load_stream(spark, data_dir, AIR_LOG)
    work_dir = new_scratch_path(spark, "latest-air")
    return readings.start_latest_air(air_log, work_dir).finish()


def stream_trailing_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each cell's trailing mean rainfall as readings arrive."""
    rain_log = load_stream(spark, data_dir, RAIN_LOG)
    work_dir = new_scratch_path(spark, "trailing-rain")
    return readings.start_trailing_rain(rain_log, work_dir).finish()


def stream_match_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream inner join of tickets and PM2.5 readings on cell and date."""
    paths = table_path(data_dir, STAGED_TICKETS), table_path(data_dir, AIR_LOG)
    return matching.start_ticket_air_join(
        spark, *paths, new_scratch_path(spark, "match")
    ).finish()
