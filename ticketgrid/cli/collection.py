"""Commands that collect weather data and holiday calendars."""

from argparse import Namespace

from pyspark.sql import SparkSession

from ticketgrid.cli.arguments import (
    CALENDAR_ARGS,
    CLEAN_TICKETS_ARG,
    CLEANING_ARGS,
    CONTEXT_ARGS,
    CSV_OUTPUT_ARGS,
    TRIGGER_INTERVAL_ARG,
    JOB_FOLDER_ARG,
    LOG_ARGS,
    PERIOD_ARGS,
    PLACE_ARG,
    RATE_LIMIT_ARG,
    RAW_TICKETS_ARG,
    SERVICE_ARGS,
    TOPIC_ARG,
    YEAR_ARGS,
    CommandGroup,
    arg,
    build_cleaning_config,
    build_context,
    build_period,
    build_service,
)
from ticketgrid.config import CALENDAR_PLACES, COLLECTION_PERIOD
from ticketgrid.operators.feeds import AIR, FEEDS
from ticketgrid.plans import collection, fetching, holidays
from ticketgrid.plans.top_up import backfill_features
from ticketgrid.results import JobResult
from ticketgrid.sources.http import Fetcher
from ticketgrid.sources.loads import open_reading_store
from ticketgrid.sources.services import LiveService
from ticketgrid.sources.topics import open_topic
from ticketgrid.streaming.consumers import WeatherConsumer, start_decoding

commands = CommandGroup()

_FEEDS = {feed.name: feed for feed in FEEDS}
_PLACES = arg(
    "--places", "whose calendars to fetch", nargs="+", default=list(CALENDAR_PLACES)
)
_PAGES = arg("pages", "the table of fetched year pages")
_PER_BATCH = arg(
    "--per-batch", "the most Kafka messages, or files, in a micro-batch", type=int
)
_FAILURES = arg("--failures", "the table to overwrite with what failed", required=True)


@commands.taking(
    CLEAN_TICKETS_ARG,
    TOPIC_ARG,
    arg("--only-new", "skip cells that the topic has", action="store_true"),
)
def publish_cells(spark: SparkSession, args: Namespace) -> None:
    """Publish each distinct grid cell in the clean tickets as a JSON message."""
    collection.publish_cells(
        spark, args.tickets, open_topic(args.topic), only_new=args.only_new
    )


@commands.taking(CLEAN_TICKETS_ARG, TOPIC_ARG, *LOG_ARGS)
def publish_unfetched(spark: SparkSession, args: Namespace) -> JobResult:
    """Publish only the ticket cells that are missing from at least one log."""
    tables = (args.tickets, args.rain_log, args.air_log)
    topic = open_topic(args.topic)
    return collection.publish_unfetched_cells(spark, *tables, topic)


@commands.taking(TOPIC_ARG, JOB_FOLDER_ARG, TRIGGER_INTERVAL_ARG)
def decode_messages(spark: SparkSession, args: Namespace) -> None:
    """Validate a topic's messages, keeping the bad ones in FOLDER/dead_letters."""
    start_decoding(spark, open_topic(args.topic), args.folder, args.every).finish()


@commands.taking(
    arg("feed", "the weather to collect", choices=list(_FEEDS)),
    TOPIC_ARG,
    JOB_FOLDER_ARG,
    arg("--store", "the keyed store, if not FOLDER/store"),
    *PERIOD_ARGS,
    *SERVICE_ARGS,
    _PER_BATCH,
    TRIGGER_INTERVAL_ARG,
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume cell messages and write daily readings to FOLDER/log and the keyed store."""
    feed = _FEEDS[args.feed]
    store = open_reading_store(spark, args.store or f"{args.folder}/store")
    service = build_service(spark, args, feed)
    consumer = WeatherConsumer(
        spark, feed, service, args.folder, store, build_period(args)
    )
    consumer.start(open_topic(args.topic, args.per_batch), args.every).finish()


@commands.taking(
    TOPIC_ARG,
    JOB_FOLDER_ARG,
    *PERIOD_ARGS,
    *SERVICE_ARGS,
    _PER_BATCH,
    TRIGGER_INTERVAL_ARG,
)
def stream_context(spark: SparkSession, args: Namespace) -> JobResult:
    """Run both consumers and keep FOLDER/context up to date from their CSV logs."""
    topic = open_topic(args.topic, args.per_batch)
    service = build_service(spark, args, *FEEDS)
    period = build_period(args)
    return collection.follow_context(
        spark, topic, service, args.folder, period, args.every
    )


@commands.taking(
    CLEAN_TICKETS_ARG, JOB_FOLDER_ARG, *CONTEXT_ARGS, *PERIOD_ARGS, *SERVICE_ARGS
)
def top_up(spark: SparkSession, args: Namespace) -> JobResult:
    """Backfill only the tickets' missing readings and write FOLDER/features."""
    service = build_service(spark, args, *FEEDS)
    period = build_period(args) or COLLECTION_PERIOD
    return backfill_features(
        spark, args.tickets, build_context(args), service, args.folder, period
    )


@commands.taking(
    CLEAN_TICKETS_ARG,
    JOB_FOLDER_ARG,
    arg("--topic", "the topic, if not FOLDER/topic"),
    *PERIOD_ARGS,
    *SERVICE_ARGS,
)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Publish the tickets' cells, then run both consumers until the topic is drained."""
    topic = open_topic(args.topic) if args.topic else None
    service = build_service(spark, args, *FEEDS)
    collection.collect_context(
        spark, args.tickets, service, args.folder, topic, build_period(args)
    )


@commands.taking(
    RAW_TICKETS_ARG,
    JOB_FOLDER_ARG,
    *CALENDAR_ARGS,
    *CLEANING_ARGS,
    *PERIOD_ARGS,
    *SERVICE_ARGS,
)
def refresh(spark: SparkSession, args: Namespace) -> JobResult:
    """Clean raw tickets, collect their weather data and write FOLDER/features."""
    service = build_service(spark, args, *FEEDS)
    config = build_cleaning_config(spark, args)
    tables = (args.tickets, args.holidays)
    period = build_period(args)
    return collection.refresh_features(
        spark, *tables, service, args.folder, *config, period, args.place
    )


@commands.taking(
    CLEAN_TICKETS_ARG,
    arg("output", "the CSV folder to overwrite"),
    _FAILURES,
    *PERIOD_ARGS,
    *SERVICE_ARGS,
)
def backfill_air(spark: SparkSession, args: Namespace) -> JobResult:
    """Fetch PM2.5 for every ticket cell in one batch and write the daily means."""
    service = build_service(spark, args, AIR)
    period = build_period(args)
    return fetching.backfill_air(
        spark, args.tickets, service, args.output, args.failures, period
    )


@commands.taking(
    CLEAN_TICKETS_ARG, arg("table", "the table of answers"), *PERIOD_ARGS, *SERVICE_ARGS
)
def fetch_answers(spark: SparkSession, args: Namespace) -> JobResult:
    """Fetch and store both feeds' raw responses for ticket cells that have none yet."""
    service = build_service(spark, args, *FEEDS)
    period = build_period(args) or COLLECTION_PERIOD
    return fetching.fetch_answers(spark, args.tickets, service, args.table, period)


@commands.taking(
    CLEAN_TICKETS_ARG,
    JOB_FOLDER_ARG,
    arg("--attempts", "how often to ask for a cell at most", type=int, default=3),
    *PERIOD_ARGS,
    *SERVICE_ARGS,
)
def fetch_with_retries(spark: SparkSession, args: Namespace) -> JobResult:
    """Fetch and store both feeds' raw responses, retrying failed cells."""
    service = build_service(spark, args, *FEEDS, replay=True)
    period = build_period(args) or COLLECTION_PERIOD
    max_attempts = args.attempts
    return fetching.fetch_with_retries(
        spark, args.tickets, service, args.folder, period, max_attempts
    )


@commands.taking(_PAGES, _PLACES, *YEAR_ARGS, RATE_LIMIT_ARG)
def fetch_pages(spark: SparkSession, args: Namespace) -> JobResult:
    """Fetch and store live calendar pages as input for the calendar command."""
    service = LiveService(Fetcher(args.rate))
    years = (args.first_year, args.last_year)
    return fetching.fetch_pages(spark, service, args.pages, args.places, years)


@commands.taking(
    CLEAN_TICKETS_ARG, JOB_FOLDER_ARG, _PLACES, *PERIOD_ARGS, *YEAR_ARGS, RATE_LIMIT_ARG
)
def fetch_live(spark: SparkSession, args: Namespace) -> JobResult:
    """Fetch and store live API responses and calendar pages as input for the other commands."""
    service = LiveService(Fetcher(args.rate))
    period = build_period(args) or COLLECTION_PERIOD
    places = args.places
    years = (args.first_year, args.last_year)
    return fetching.fetch_live(
        spark, args.tickets, service, args.folder, period, places, years
    )


@commands.taking(_PAGES, *CSV_OUTPUT_ARGS, _FAILURES, *YEAR_ARGS)
def calendar(spark: SparkSession, args: Namespace) -> JobResult:
    """Parse fetched yearly calendar pages into a holiday calendar."""
    paths = (args.pages, args.output, args.failures)
    years = (args.first_year, args.last_year)
    return holidays.build_calendar(spark, *paths, *years, single_file=args.single_file)


@commands.taking(
    CLEAN_TICKETS_ARG, _PAGES, JOB_FOLDER_ARG, *LOG_ARGS, PLACE_ARG, *YEAR_ARGS
)
def enrich_from_pages(spark: SparkSession, args: Namespace) -> JobResult:
    """Write FOLDER/features with holiday flags from one location's fetched calendar pages."""
    tables = args.tickets, args.pages, args.rain_log, args.air_log
    years = args.first_year, args.last_year
    return holidays.enrich_from_pages(spark, *tables, args.folder, args.place, years)
