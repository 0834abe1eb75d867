"""Queries that summarise, encode and model the tickets."""

from pyspark.sql import DataFrame, SparkSession

from ticketgrid.models import tags as tag_predictions
from ticketgrid.models import volume
from ticketgrid.operators import context, estimates, hotspots, reports, tags
from ticketgrid.operators.cleaning import with_coordinates
from ticketgrid.operators.enrichment import build_cell_day_panel
from ticketgrid.operators.feeds import hourly_air
from ticketgrid.queries import inputs
from ticketgrid.queries.inputs import load, load_all, load_repartitioned
from ticketgrid.runtime import new_scratch_path
from ticketgrid.schemas import (
    AIR_LOG,
    AIR_RESPONSES,
    HOLIDAYS,
    RAIN_LOG,
    STAGED_TICKETS,
    TAG_VOCABULARY,
    TICKETS,
)
from ticketgrid.sources.tables import Source, read_table, write_table


def latest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent clean tickets."""
    return reports.get_latest_tickets(load(spark, data_dir, STAGED_TICKETS))


def learn_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean tickets' tag vocabulary, most frequent first, and save it for encoding."""
    vocabulary = tags.learn_vocabulary(load(spark, data_dir, STAGED_TICKETS))
    return write_table(vocabulary, new_scratch_path(spark, "vocabulary"))


def multi_hot_tags(
    spark: SparkSession, data_dir: str, saved_vocabulary: Source | None = None
) -> DataFrame:
    """Multi-hot encode each clean ticket's tags using a learned or saved vocabulary."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    if saved_vocabulary is None:
        return tags.multi_hot_encode(tickets, tags.learn_vocabulary(tickets))
    return tags.multi_hot_encode(
        tickets, read_table(spark, saved_vocabulary, TAG_VOCABULARY)
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring complaint types to measure label overlap."""
    return tags.count_cooccurrences(load(spark, data_dir, STAGED_TICKETS))


def district_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feature table by district, week and complaint type."""
    return reports.aggregate_district_weeks(inputs.features(spark, data_dir))


def tag_share_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint type's share of tickets by recent rainfall band and by PM2.5 band."""
    return reports.compute_tag_shares(inputs.features(spark, data_dir))


def holiday_week_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each complaint type's daily ticket rate in holiday and non-holiday weeks."""
    tickets, holidays = load_all(spark, data_dir, STAGED_TICKETS, HOLIDAYS)
    return reports.compute_holiday_effect(tickets, holidays)


def coarse_grid_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets, rainfall and PM2.5 by 0.1-degree cell and day for regional maps."""
    tables = load_all(spark, data_dir, STAGED_TICKETS, RAIN_LOG, AIR_LOG)
    return context.aggregate_to_coarse_grid(*tables)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells with at least 30 tickets each into contiguous complaint hotspots."""
    return hotspots.find_regions(load(spark, data_dir, STAGED_TICKETS))


def approx_lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cells and cell-days per province and year to size a collection run."""
    return estimates.estimate_lookup_counts(load(spark, data_dir, STAGED_TICKETS))


def approx_hourly_air_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of hourly PM2.5 to capture peaks that daily means smooth out."""
    hourly_readings = hourly_air(load_repartitioned(spark, data_dir, AIR_RESPONSES))
    return estimates.estimate_monthly_air_quantiles(hourly_readings)


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with at least 1% of the raw tickets, such as a map's default pin location."""
    return estimates.find_hot_cells(with_coordinates(load(spark, data_dir, TICKETS)))


def tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a complaint type model, and return predictions for held-out cell-days."""
    features = inputs.features(spark, data_dir)
    vocabulary = inputs.allowed_tags(spark, data_dir)
    model_path = new_scratch_path(spark, "tag-model")
    return tag_predictions.train_and_evaluate(features, vocabulary, model_path).rows


def ticket_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a daily ticket count model, and return predictions for held-out cell-days."""
    tickets = load(spark, data_dir, STAGED_TICKETS)
    panel = build_cell_day_panel(tickets, *inputs.context(data_dir).read(spark))
    return volume.train_and_evaluate(
        panel, new_scratch_path(spark, "volume-model")
    ).rows
