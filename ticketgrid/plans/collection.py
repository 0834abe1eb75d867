"""Collection pipeline: publish ticket cells, consume them and build the feature table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticketgrid.config import DEFAULT_RULES, DEFAULT_TAGS, CleaningRules, Period
from ticketgrid.operators import cleaning, logs
from ticketgrid.operators.cells import (
    decode_messages,
    encode_messages,
    count_tickets_by_cell,
)
from ticketgrid.operators.feeds import AIR, RAIN
from ticketgrid.operators.tags import Vocabulary
from ticketgrid.plans.features import Context, enrich_tickets
from ticketgrid.results import JobResult
from ticketgrid.runtime import checkpoint
from ticketgrid.schemas import (
    AIR_LOG,
    CELL_KEY,
    FEATURES,
    RAIN_LOG,
    STAGED_TICKETS,
    TICKETS,
)
from ticketgrid.sources.csv_files import read_materialized_csv
from ticketgrid.sources.files import is_write_complete, make_folder
from ticketgrid.sources.loads import KeyedTable, open_reading_store
from ticketgrid.sources.services import Service
from ticketgrid.sources.tables import Source, read_stream, read_table, write_table
from ticketgrid.sources.topics import FolderTopic, Topic
from ticketgrid.streaming.consumers import WeatherConsumer
from ticketgrid.streaming.readings import start_context_aggregation


@dataclass(frozen=True)
class Collection:
    """A run's two consumers, which provide access to their logs, and their shared store."""

    rain: WeatherConsumer
    air: WeatherConsumer
    store: KeyedTable


def publish_cells(
    spark: SparkSession, tickets: Source, topic: Topic, *, only_new: bool = False
) -> None:
    """Publish the distinct cells of clean tickets. If `only_new`, skip those already published."""
    cells = count_tickets_by_cell(read_table(spark, tickets, STAGED_TICKETS))
    if only_new:
        published = decode_messages(topic.read(spark)).select(*CELL_KEY).distinct()
        cells = cells.join(published, CELL_KEY, "left_anti")
    topic.publish(encode_messages(cells))


def publish_unfetched_cells(
    spark: SparkSession,
    tickets: Source,
    rain_log: Source,
    air_log: Source,
    topic: Topic,
) -> JobResult:
    """Publish and return the ticket cells that are missing from at least one log."""
    unfetched = logs.unfetched_cells(
        read_table(spark, tickets, STAGED_TICKETS),
        read_table(spark, rain_log, RAIN_LOG),
        read_table(spark, air_log, AIR_LOG),
    )
    cells = checkpoint(unfetched)
    topic.publish(encode_messages(cells))
    return JobResult(cells)


def consume_both(
    spark: SparkSession,
    topic: Topic,
    service: Service,
    folder: str,
    period: Period | None = None,
) -> Collection:
    """Run both consumers concurrently until each has processed every message in the topic.

    They write to ``FOLDER/rain`` and ``FOLDER/pm25`` and share ``FOLDER/store``. If one fails, the
    other runs to completion before the error is raised.
    """
    consumers = _create_consumers(spark, service, folder, period)
    air_job = consumers.air.start(topic)
    try:
        consumers.rain.start(topic).query.awaitTermination()
    finally:
        air_job.query.awaitTermination()
    return consumers


def follow_context(
    spark: SparkSession,
    topic: Topic,
    service: Service,
    folder: str,
    period: Period | None = None,
    every: str | None = None,
) -> JobResult:
    """Keep ``FOLDER/context`` up to date by streaming the CSV logs written by `consume_both`.

    Returns once the table has caught up with the topic. If the trigger interval `every` is set,
    the consumers and the table's streaming query run concurrently until one fails or is stopped.
    """
    if every is None:
        consumers, jobs = consume_both(spark, topic, service, folder, period), []
    else:
        consumers = _create_consumers(spark, service, folder, period)
        jobs = [consumers.rain.start(topic, every), consumers.air.start(topic, every)]
    try:
        jobs.append(
            start_context_aggregation(
                _read_log_stream(consumers.rain),
                _read_log_stream(consumers.air),
                folder,
                every=every,
            )
        )
        while not any(job.query.awaitTermination(timeout=1) for job in jobs):
            continue
    finally:
        for job in jobs:
            job.query.stop()
    return JobResult(jobs[-1].read())


def _create_consumers(
    spark: SparkSession, service: Service, folder: str, period: Period | None
) -> Collection:
    store = open_reading_store(spark, f"{folder}/store")
    rain = WeatherConsumer(spark, RAIN, service, f"{folder}/{RAIN.name}", store, period)
    air = WeatherConsumer(spark, AIR, service, f"{folder}/{AIR.name}", store, period)
    return Collection(rain, air, store)


def _read_log_stream(consumer: WeatherConsumer) -> DataFrame:
    log = consumer.log
    make_folder(log.spark, log.path)
    return read_stream(log.spark, log.path, log.layout, csv=True)


def collect_context(
    spark: SparkSession,
    tickets: Source,
    service: Service,
    folder: str,
    topic: Topic | None = None,
    period: Period | None = None,
) -> Collection:
    """Publish the cells of clean tickets, by default to ``FOLDER/topic``, then run `consume_both`.

    On a rerun, only new cells are published and each consumer resumes where it stopped.
    """
    topic = topic or FolderTopic(f"{folder}/topic")
    publish_cells(spark, tickets, topic, only_new=True)
    return consume_both(spark, topic, service, folder, period)


def refresh_features(
    spark: SparkSession,
    tickets: Source,
    holidays: Source,
    service: Service,
    folder: str,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
    period: Period | None = None,
    place: str | None = None,
) -> JobResult:
    """Build ``FOLDER/clean``, both logs and ``FOLDER/features``, starting from raw tickets.

    Each folder corresponds to one run. Rerunning with the same folder skips completed stages.
    """
    clean_path = f"{folder}/clean"
    features_path = f"{folder}/features"
    if is_write_complete(spark, features_path):
        return JobResult(read_materialized_csv(spark, [features_path], FEATURES))
    if not is_write_complete(spark, clean_path):
        raw = read_table(spark, tickets, TICKETS, spread=True)
        write_table(cleaning.clean(raw, vocabulary, rules), clean_path)
    cleaned = spark.read.schema(STAGED_TICKETS.ddl).parquet(clean_path)
    consumers = collect_context(spark, cleaned, service, folder, period=period)
    context = Context(
        holidays, consumers.rain.readings(), consumers.air.readings(), place
    )
    return enrich_tickets(spark, cleaned, context, features_path)
