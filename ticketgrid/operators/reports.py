"""Summaries of clean tickets and of the feature table."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ticketgrid.functions.dates import week_start
from ticketgrid.functions.numbers import exact_mean
from ticketgrid.functions.tags import distinct_tags
from ticketgrid.operators.holidays import with_holiday_flag
from ticketgrid.operators.tags import explode_tags
from ticketgrid.schemas import TICKET_COLUMNS


def get_latest_tickets(tickets: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` latest tickets with their ``position``, breaking ties on the other columns."""
    order_by = [
        F.desc("date"),
        *[column for column in TICKET_COLUMNS if column != "date"],
    ]
    latest = tickets.orderBy(*order_by).limit(n)
    position = F.row_number().over(Window.orderBy(*order_by))
    return latest.select(position.alias("position"), *TICKET_COLUMNS)


def weekly_tag_counts(tickets: DataFrame) -> DataFrame:
    """Count tickets per district, week and tag. Also supports streaming DataFrames."""
    return _group_by_district_week_and_tag(tickets).agg(F.count("*").alias("n_tickets"))


def aggregate_district_weeks(features: DataFrame) -> DataFrame:
    """Return the ticket count, holiday flag and mean weather per district, week and tag."""
    return _group_by_district_week_and_tag(features).agg(
        F.count("*").alias("n_tickets"),
        F.bool_or("holiday_this_week").alias("holiday_this_week"),
        exact_mean("avg_precipitation_7days").alias("mean_precipitation"),
        exact_mean("pm2_5").alias("mean_pm2_5"),
    )


def compute_tag_shares(
    features: DataFrame, rain_band_width: int = 5, air_band_width: int = 10
) -> DataFrame:
    """Compute the share of tickets with each tag, per rainfall band and per PM2.5 band."""

    def assign_band(measure: str, column: str, width: int) -> Column:
        band_start = F.floor(F.col(column) / width) * float(width)
        return F.struct(F.lit(measure), band_start.try_cast("int"))

    bands = [
        assign_band("rain", "avg_precipitation_7days", rain_band_width),
        assign_band("pm25", "pm2_5", air_band_width),
    ]
    # Append a null tag to every ticket to compute the band totals in the same pass.
    tags = F.array_append(
        distinct_tags(F.col("type_array")), F.lit(None).cast("string")
    )
    counts = (
        features.select(tags.alias("tags"), F.array(*bands).alias("bands"))
        .select("tags", F.inline("bands").alias("measure", "band_start"))
        .select("measure", "band_start", F.explode("tags").alias("tag"))
        .groupBy("measure", "band_start", "tag")
        .agg(F.count("*").alias("n_tickets"))
    )
    band_total = F.max(F.when(F.isnull("tag"), F.col("n_tickets")))
    return (
        counts.withColumn(
            "n_band", band_total.over(Window.partitionBy("measure", "band_start"))
        )
        .filter(F.isnotnull("tag"))
        .withColumn("share", F.col("n_tickets") / F.col("n_band"))
    )


def compute_holiday_effect(tickets: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute each tag's daily ticket rate in holiday and non-holiday weeks, and their ratio.

    Rates cover every day from the first ticket date through the last, including days with no
    tickets.
    """
    is_holiday_week = F.col("holiday_this_week")
    date_range = tickets.agg(F.sequence(F.min("date"), F.max("date")).alias("dates"))
    date_spine = with_holiday_flag(
        date_range.select(F.explode("dates").alias("date")), holidays
    )
    n_days = date_spine.agg(
        F.array(F.count_if(is_holiday_week), F.count_if(~is_holiday_week))
    ).scalar()
    counts = (
        explode_tags(with_holiday_flag(tickets, holidays))
        .groupBy("tag")
        .agg(
            F.count_if(is_holiday_week).alias("n_holiday"),
            F.count_if(~is_holiday_week).alias("n_other"),
        )
        .withColumn("n_days", n_days)
    )
    rates = {
        "holiday_rate": F.try_divide("n_holiday", F.get("n_days", 0)),
        "other_rate": F.try_divide("n_other", F.get("n_days", 1)),
    }
    lift = F.try_divide("holiday_rate", "other_rate")
    return counts.withColumns(rates).withColumn("lift", lift).drop("n_days")


def _group_by_district_week_and_tag(tickets: DataFrame) -> GroupedData:
    with_week = tickets.withColumn("week_start", week_start(F.col("date")))
    return explode_tags(with_week).groupBy("district", "week_start", "tag")
