"""Jobs that rebuild, repair and update the stored readings."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ticketgrid.operators import feeds, logs
from ticketgrid.operators.context import get_air_readings, get_rain_readings
from ticketgrid.operators.feeds import AIR, RAIN
from ticketgrid.operators.relational import union_all
from ticketgrid.results import JobResult
from ticketgrid.runtime import checkpoint
from ticketgrid.schemas import AIR_LOG, CELL_KEY, RAIN_LOG, READING_CACHE
from ticketgrid.sources.loads import open_reading_store
from ticketgrid.sources.tables import Source, read_table, require_columns, write_table


def quarantine_responses(
    spark: SparkSession, rain_responses: Source, air_responses: Source, output_path: str
) -> JobResult:
    """Overwrite `output_path` with the responses that yield no readings, including their bodies."""
    failed_responses = union_all(
        feeds.failed_answers(
            feed, read_table(spark, responses, feed.responses, spread=True)
        )
        for feed, responses in [(RAIN, rain_responses), (AIR, air_responses)]
    )
    return JobResult(write_table(failed_responses, output_path))


def rebuild_rain(spark: SparkSession, responses: Source, output_path: str) -> JobResult:
    """Overwrite the table at `output_path` with daily rainfall from all recorded responses."""
    responses_df = read_table(spark, responses, RAIN.responses, spread=True)
    return JobResult(write_table(feeds.build_rain_series(responses_df), output_path))


def rebuild_air(spark: SparkSession, responses: Source, output_path: str) -> JobResult:
    """Overwrite the table at `output_path` with daily mean PM2.5 from all recorded responses."""
    responses_df = read_table(spark, responses, AIR.responses)
    return JobResult(
        write_table(feeds.build_daily_air_series(responses_df), output_path)
    )


def repair_rain_log(
    spark: SparkSession, rain_log: Source, output_path: str
) -> JobResult:
    """Overwrite `output_path` with a copy of the rain log with swapped coordinates corrected."""
    log_df = read_table(spark, rain_log, RAIN_LOG)
    require_columns(log_df, CELL_KEY, RAIN_LOG.name)
    return JobResult(write_table(logs.repair_axes(log_df), output_path))


def compact_logs(
    spark: SparkSession, rain_log: Source, air_log: Source, output_path: str
) -> JobResult:
    """Overwrite the table at `output_path` with the latest reading per metric, cell and date."""
    log_dfs = read_table(spark, rain_log, RAIN_LOG), read_table(spark, air_log, AIR_LOG)
    return JobResult(write_table(logs.compact(*log_dfs), output_path))


def append_new_rain(spark: SparkSession, responses: Source, log_path: str) -> JobResult:
    """Append new or changed readings from `responses` to a Parquet rain log.

    Returns the appended readings with their ``reason``. Existing rows are never modified, and the
    job is idempotent.
    """
    log_df = spark.read.parquet(log_path)
    require_columns(log_df, list(RAIN_LOG.columns), RAIN_LOG.name)
    readings = feeds.extract_rain_readings(
        read_table(spark, responses, RAIN.responses, spread=True)
    )
    changes = checkpoint(logs.find_rain_changes(readings, log_df))
    if not changes.isEmpty():
        last_seq = log_df.agg(F.max("append_seq")).first()[0] or 0
        logs.to_log_rows(RAIN, changes, last_seq + 1).write.parquet(
            log_path, mode="append"
        )
    return JobResult(changes)


def upsert_logs(
    spark: SparkSession,
    rain_log: Source,
    air_log: Source,
    store_path: str,
    load_name: str,
    cache: Source | None = None,
) -> JobResult:
    """Upsert the most recently appended reading for each key into the key-value store.

    An empty store is first seeded from `cache`, a key-value dump. Returns the entire store with a
    ``change`` column for each key.
    """
    store = open_reading_store(spark, store_path)
    if cache is not None and store.is_empty():
        store.upsert("cache", read_table(spark, cache, READING_CACHE))
    rain_upserts = logs.build_upserts(
        RAIN, get_rain_readings(read_table(spark, rain_log, RAIN_LOG))
    )
    air_upserts = logs.build_upserts(
        AIR, get_air_readings(read_table(spark, air_log, AIR_LOG))
    )
    store.upsert(
        load_name,
        rain_upserts.select("key", "value").union(air_upserts.select("key", "value")),
    )
    return JobResult(store.read_changes(load_name))
