"""Queries that rebuild, repair and validate the stored weather readings."""

from pyspark.sql import DataFrame, SparkSession

from ticketgrid.operators import feeds, logs
from ticketgrid.plans import readings as jobs
from ticketgrid.queries.inputs import load, load_all, load_repartitioned, table_path
from ticketgrid.runtime import new_scratch_path
from ticketgrid.schemas import (
    AIR_LOG,
    AIR_RESPONSES,
    RAIN_LOG,
    RAIN_RESPONSES,
    READING_CACHE,
)
from ticketgrid.sources.tables import write_table


def feed_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine recorded responses with no usable readings and list their failure reasons."""
    response_paths = table_path(data_dir, RAIN_RESPONSES), table_path(
        data_dir, AIR_RESPONSES
    )
    result = jobs.quarantine_responses(
        spark, *response_paths, new_scratch_path(spark, "failed-answers")
    )
    return result.rows.drop("status", "body")


def rebuild_rain_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid rainfall value per cell and date across all recorded responses."""
    responses_path = table_path(data_dir, RAIN_RESPONSES)
    return jobs.rebuild_rain(
        spark, responses_path, new_scratch_path(spark, "daily-rain")
    ).rows


def hourly_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the recorded PM2.5 responses into one row per hour."""
    return feeds.hourly_air(load_repartitioned(spark, data_dir, AIR_RESPONSES)).drop(
        "date"
    )


def rebuild_daily_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily mean PM2.5 from the latest value for each hour, with the count of hours used."""
    responses_path = table_path(data_dir, AIR_RESPONSES)
    return jobs.rebuild_air(
        spark, responses_path, new_scratch_path(spark, "daily-air")
    ).rows


def repair_rain_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the rain log, fixing swapped lat/long and recomputing cells with standard rounding."""
    rain_log_path = table_path(data_dir, RAIN_LOG)
    return jobs.repair_rain_log(
        spark, rain_log_path, new_scratch_path(spark, "rain-log")
    ).rows


def compact_reading_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both logs into one table with the latest reading per metric, cell and date."""
    log_paths = table_path(data_dir, RAIN_LOG), table_path(data_dir, AIR_LOG)
    return jobs.compact_logs(
        spark, *log_paths, new_scratch_path(spark, "readings")
    ).rows


def missing_reading_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing date ranges to refetch for each logged cell."""
    return logs.find_missing_ranges(*load_all(spark, data_dir, RAIN_LOG, AIR_LOG))


def append_new_rain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new and revised rainfall to a scratch copy of the log and return the appended rows."""
    scratch_log_path = new_scratch_path(spark, "rain-log")
    write_table(load(spark, data_dir, RAIN_LOG), scratch_log_path)
    return jobs.append_new_rain(
        spark, table_path(data_dir, RAIN_RESPONSES), scratch_log_path
    ).rows


def upsert_reading_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both logs into a keyed store seeded from the cache; report each key's change type."""
    rain_log, air_log = load_all(spark, data_dir, RAIN_LOG, AIR_LOG)
    cache = load(spark, data_dir, READING_CACHE)
    store_path = new_scratch_path(spark, "store")
    return jobs.upsert_logs(spark, rain_log, air_log, store_path, "logs", cache).rows


def list_cache_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all cache keys, decoding the well-formed ones into metric, cell and date."""
    return logs.decode_keys(load(spark, data_dir, READING_CACHE))
