"""Helpers for loading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticketgrid.operators.enrichment import enrich
from ticketgrid.operators.feeds import Feed
from ticketgrid.operators.tags import Vocabulary, collect_if_small
from ticketgrid.plans.features import Context
from ticketgrid.schemas import (
    AIR_LOG,
    ALLOWED_TAGS,
    CELL_MESSAGES,
    HOLIDAYS,
    RAIN_LOG,
    STAGED_TICKETS,
    DatasetSchema,
)
from ticketgrid.sources.services import RecordedService
from ticketgrid.sources.tables import read_stream, read_table, read_tables
from ticketgrid.sources.topics import FolderTopic


def table_path(data_dir: str, dataset: DatasetSchema) -> str:
    """Return the Parquet path of a dataset under `data_dir`."""
    return f"{data_dir}/{dataset.name}.parquet"


def load(spark: SparkSession, data_dir: str, dataset: DatasetSchema) -> DataFrame:
    """Load a dataset as a DataFrame."""
    return read_table(spark, table_path(data_dir, dataset), dataset)


def load_all(
    spark: SparkSession, data_dir: str, *datasets: DatasetSchema
) -> list[DataFrame]:
    """Load several datasets as DataFrames."""
    return read_tables(
        spark, *[(table_path(data_dir, dataset), dataset) for dataset in datasets]
    )


def load_repartitioned(
    spark: SparkSession, data_dir: str, dataset: DatasetSchema
) -> DataFrame:
    """Load a dataset with enough partitions to use every core, for expensive per-row work."""
    return read_table(spark, table_path(data_dir, dataset), dataset, spread=True)


def load_stream(
    spark: SparkSession, data_dir: str, dataset: DatasetSchema
) -> DataFrame:
    """Load a dataset's files as a streaming DataFrame."""
    return read_stream(spark, table_path(data_dir, dataset), dataset)


def allowed_tags(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the allowed complaint categories."""
    return collect_if_small(load(spark, data_dir, ALLOWED_TAGS))


def context(data_dir: str) -> Context:
    """Return the enrichment context: the holiday calendar, rain log and air quality log."""
    return Context(
        *(table_path(data_dir, dataset) for dataset in (HOLIDAYS, RAIN_LOG, AIR_LOG))
    )


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the clean tickets, with tags as arrays."""
    return enrich(load(spark, data_dir, STAGED_TICKETS), *context(data_dir).read(spark))


def cell_topic(data_dir: str) -> FolderTopic:
    """Return the file-backed topic of cell messages."""
    return FolderTopic(table_path(data_dir, CELL_MESSAGES))


def recorded(
    spark: SparkSession, data_dir: str, *feeds: Feed, replay: bool = False
) -> RecordedService:
    """Create a service backed by the recorded responses of the given feeds."""
    tables = load_all(spark, data_dir, *[feed.responses for feed in feeds])
    return RecordedService(
        {feed.name: table for feed, table in zip(feeds, tables)}, replay
    )
