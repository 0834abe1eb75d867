"""Queries that collect enrichment data: publish grid cells and fetch readings and calendars.

Recorded responses in the data directory are used in place of the live services.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import CALENDAR_YEARS
from ticketgrid.operators import cells, feeds
from ticketgrid.operators.feeds import AIR, RAIN, Feed
from ticketgrid.operators.holidays import extract_first_table_rows, find_missing_pages
from ticketgrid.operators.relational import union_all
from ticketgrid.plans import collection as jobs
from ticketgrid.plans import fetching, top_up
from ticketgrid.plans.holidays import build_calendar, enrich_from_pages
from ticketgrid.queries.inputs import (
    allowed_tags,
    cell_topic,
    context,
    load,
    load_all,
    load_repartitioned,
    recorded,
    table_path,
)
from ticketgrid.runtime import new_scratch_path
from ticketgrid.schemas import (
    AIR_LOG,
    CELL_KEY,
    HOLIDAY_PAGES,
    HOLIDAYS,
    RAIN_LOG,
    STAGED_TICKETS,
    TICKETS,
)
from ticketgrid.sources.loads import open_reading_store
from ticketgrid.sources.services import CALENDAR_FEED, RecordedService
from ticketgrid.sources.topics import FolderTopic
from ticketgrid.streaming.consumers import WeatherConsumer, start_decoding


def publish_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each distinct cell of the clean tickets, and read the messages back."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    jobs.publish_cells(spark, load(spark, data_dir, STAGED_TICKETS), topic)
    return cells.decode_messages(topic.read(spark)).select("lat", "lon", "value")


def unfetched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the ticket cells for which a feed has never been collected."""
    tables = load_all(spark, data_dir, STAGED_TICKETS, RAIN_LOG, AIR_LOG)
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    return jobs.publish_unfetched_cells(spark, *tables, topic).rows


def sample_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample two distinct ticket cells for a trial collection run."""
    return cells.sample_cells(load(spark, data_dir, STAGED_TICKETS))


def decode_cell_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's messages as a stream, retaining invalid messages as dead letters."""
    return start_decoding(
        spark, cell_topic(data_dir), new_scratch_path(spark, "decode")
    ).finish()


def rainfall_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily rainfall for each cell message to a CSV log and the key-value store."""
    log_df = _consume(spark, data_dir, RAIN)
    return log_df.select(
        "message_id", "date", "lat", "long", *CELL_KEY, "precipitation_mm"
    )


def air_quality_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily mean PM2.5 for each cell message to a CSV log and the key-value store."""
    return _consume(spark, data_dir, AIR).select(
        "message_id", "date", "pm2_5", *CELL_KEY
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers independently on the topic and return each one's outcome per message."""
    service = recorded(spark, data_dir, RAIN, AIR)
    folder = new_scratch_path(spark, "fan-out")
    run = jobs.consume_both(spark, cell_topic(data_dir), service, folder)
    return union_all(
        consumer.outcomes.read().withColumn("consumer", F.lit(consumer.feed.name))
        for consumer in (run.rain, run.air)
    ).select("consumer", "message_id", "outcome", "n_rows")


def collect_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ticket cells, run both consumers, and return the populated key-value store."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    service = recorded(spark, data_dir, RAIN, AIR)
    run = jobs.collect_context(
        spark, tickets, service, new_scratch_path(spark, "collect")
    )
    return run.store.read()


def refresh_features_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: clean the raw tickets, collect weather data and write the features."""
    return jobs.refresh_features(
        spark,
        table_path(data_dir, TICKETS),
        table_path(data_dir, HOLIDAYS),
        recorded(spark, data_dir, RAIN, AIR),
        new_scratch_path(spark, "refresh"),
        allowed_tags(spark, data_dir),
    ).rows


def top_up_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only cells whose tickets lack readings, then write features with a change status."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    service = recorded(spark, data_dir, RAIN, AIR)
    folder = new_scratch_path(spark, "top-up")
    return top_up.backfill_features(
        spark, tickets, context(data_dir), service, folder
    ).rows


def stream_context_from_csv_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both consumers' CSV logs to maintain the latest rainfall and PM2.5 per cell-day."""
    service = recorded(spark, data_dir, RAIN, AIR)
    folder = new_scratch_path(spark, "context")
    return jobs.follow_context(spark, cell_topic(data_dir), service, folder).rows


def fetch_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests a collection run must make, with the number of tickets each one covers."""
    plan = feeds.build_request_plan(
        cells.count_tickets_by_cell(load(spark, data_dir, STAGED_TICKETS))
    )
    return plan.select("feed", *CELL_KEY, "request", "n_tickets")


def fetch_cell_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both feeds' raw responses for every ticket cell and return each lookup's outcome."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    service = recorded(spark, data_dir, RAIN, AIR)
    result = fetching.fetch_answers(
        spark, tickets, service, new_scratch_path(spark, "answers")
    )
    return result.rows.select("feed", *CELL_KEY, "status", "body_chars", "outcome")


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch both feeds with up to three attempts per cell, retrying only failed lookups."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    service = recorded(spark, data_dir, RAIN, AIR, replay=True)
    return fetching.fetch_with_retries(
        spark, tickets, service, new_scratch_path(spark, "retries")
    ).rows


def air_quality_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch hourly PM2.5 for every ticket cell in one batch, and write the daily means as CSV."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    service = recorded(spark, data_dir, AIR)
    folder = new_scratch_path(spark, "backfill")
    return fetching.backfill_air(
        spark, tickets, service, f"{folder}/pm25", f"{folder}/failed"
    ).rows


def fetch_calendar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a calendar page for each recorded place and year and return each request's outcome."""
    pages = load(spark, data_dir, HOLIDAY_PAGES)
    service = RecordedService({CALENDAR_FEED: pages})
    table = new_scratch_path(spark, "pages")
    fetched_pages = fetching.fetch_pages(spark, service, table, pages).rows
    return fetched_pages.select("place", "year", "status", "body_chars", "outcome")


def enrich_from_scraped_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table with holiday flags from one place's fetched calendar pages."""
    paths = (
        table_path(data_dir, t)
        for t in (STAGED_TICKETS, HOLIDAY_PAGES, RAIN_LOG, AIR_LOG)
    )
    return enrich_from_pages(spark, *paths, new_scratch_path(spark, "scraped")).rows


def scrape_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fetched yearly pages into a holiday calendar for each place, written as CSV."""
    pages_path = table_path(data_dir, HOLIDAY_PAGES)
    folder = new_scratch_path(spark, "calendar")
    return build_calendar(
        spark, pages_path, f"{folder}/holidays", f"{folder}/failed"
    ).rows


def missing_calendar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the places and years to refetch, since a missing page leaves holiday weeks unflagged."""
    return find_missing_pages(
        load_repartitioned(spark, data_dir, HOLIDAY_PAGES), *CALENDAR_YEARS
    )


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first HTML table of every stored page as rows of cell text."""
    rows = extract_first_table_rows(load_repartitioned(spark, data_dir, HOLIDAY_PAGES))
    return rows.select("page_id", "row_no", "cells")


def _consume(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    folder = new_scratch_path(spark, feed.name)
    store = open_reading_store(spark, f"{folder}/store")
    consumer = WeatherConsumer(
        spark, feed, recorded(spark, data_dir, feed), folder, store
    )
    return consumer.start(cell_topic(data_dir)).finish()
