"""Queries that build, update and audit the feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import KEEP_ALL_TICKETS_OPTIONS
from ticketgrid.functions.dates import week_start
from ticketgrid.operators import air_fill, context, enrichment
from ticketgrid.operators.holidays import filter_holiday_weeks, with_holiday_flag
from ticketgrid.plans import features as jobs
from ticketgrid.queries import inputs
from ticketgrid.queries.inputs import load, load_all
from ticketgrid.runtime import new_scratch_path
from ticketgrid.schemas import AIR_LOG, HOLIDAYS, RAIN_LOG, STAGED_TICKETS, TICKETS
from ticketgrid.sources.csv_files import stringify_arrays


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the raw tickets in one plan, and write the training table as CSV."""
    tickets_path = inputs.table_path(data_dir, TICKETS)
    vocabulary = inputs.allowed_tags(spark, data_dir)
    output_path = new_scratch_path(spark, "features")
    return jobs.build_features(
        spark, tickets_path, inputs.context(data_dir), output_path, vocabulary
    ).rows


def enrich_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean tickets with the holiday flag, rainfall and PM2.5, and write them as CSV."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    output_path = new_scratch_path(spark, "features")
    return jobs.enrich_tickets(
        spark, tickets, inputs.context(data_dir), output_path
    ).rows


def enrich_keep_all_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean tickets without deduplicating or filtering, leaving missing readings null."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    return enrichment.enrich(
        tickets, *inputs.context(data_dir).read(spark), KEEP_ALL_TICKETS_OPTIONS
    )


def enrichment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets that enrichment deduplicates, drops or zero-fills in each district."""
    tables = load_all(spark, data_dir, STAGED_TICKETS, RAIN_LOG, AIR_LOG)
    return enrichment.build_funnel(*tables)


def collapse_duplicate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clean tickets as enrichment does, adding an occurrence count to each row."""
    return enrichment.deduplicate_with_counts(load(spark, data_dir, STAGED_TICKETS))


def holiday_week_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clean tickets in holiday weeks, using both Sunday-to-Saturday and ISO weeks."""
    tickets, holidays = load_all(spark, data_dir, STAGED_TICKETS, HOLIDAYS)
    tickets_with_week = tickets.withColumn("week_start", week_start(F.col("date")))
    flagged = with_holiday_flag(tickets_with_week, holidays)
    return with_holiday_flag(flagged, holidays, "iso", "holiday_iso_week")


def holiday_week_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the clean tickets reported in a week with a holiday."""
    return filter_holiday_weeks(*load_all(spark, data_dir, STAGED_TICKETS, HOLIDAYS))


def rain_lookback_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket cell and date to the rain readings in its lookback window."""
    tickets, rain_log = load_all(spark, data_dir, STAGED_TICKETS, RAIN_LOG)
    return context.join_rain_lookback(tickets, rain_log)


def trailing_rain_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rainfall per ticket cell and date over 7-, 30- and 90-day lookback windows."""
    tickets, rain_log = load_all(spark, data_dir, STAGED_TICKETS, RAIN_LOG)
    return context.compute_trailing_rain_means(tickets, rain_log)


def fill_air_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing PM2.5 from neighbouring cells instead of dropping the affected tickets."""
    tickets, air_log = load_all(spark, data_dir, STAGED_TICKETS, AIR_LOG)
    return air_fill.fill_from_neighbours(tickets, air_log)


def cell_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every cell-day with its ticket count and context, including days with no tickets."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    output_path = new_scratch_path(spark, "panel")
    return jobs.write_panel(spark, tickets, inputs.context(data_dir), output_path).rows


def merge_late_context(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Write the feature table as of `cutoff_date`, then merge in the late-arriving readings."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    output_path = new_scratch_path(spark, "features")
    full_context = jobs.Context(*inputs.context(data_dir).read(spark))
    jobs.store_features(
        spark, tickets, full_context.before(spark, cutoff_date), output_path
    )
    merged = jobs.merge_late_readings(
        spark, tickets, full_context, output_path, cutoff_date, "late"
    )
    return stringify_arrays(merged.rows)


def rebuild_feature_month(
    spark: SparkSession,
    data_dir: str,
    month: str = "2024-12",
    cutoff_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Write the month-partitioned feature table as of `cutoff_date`, then rebuild one partition."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    output_path = new_scratch_path(spark, "features")
    full_context = jobs.Context(*inputs.context(data_dir).read(spark))
    jobs.store_features_by_month(
        spark, tickets, full_context.before(spark, cutoff_date), output_path
    )
    return stringify_arrays(
        jobs.rebuild_month(spark, tickets, full_context, output_path, month).rows
    )
