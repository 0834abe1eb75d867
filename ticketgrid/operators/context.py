"""Aggregate tickets, rainfall and PM2.5 to a common grain: one row per cell and date.

Weather depends only on the cell and date. Computing it at that grain keeps the ticket table out of
every range join and avoids skew from cells with many tickets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketgrid.functions.grid import cell_columns
from ticketgrid.functions.numbers import (
    exact_mean,
    mean_of_millionths,
    to_millionths,
    round_half_away,
)
from ticketgrid.operators.cells import get_located_tickets
from ticketgrid.operators.relational import union_all
from ticketgrid.schemas import CELL_KEY, CELL_DATE_KEY


def get_rain_readings(rain_log: DataFrame) -> DataFrame:
    """Map the rain log to grid cells. Its axes are swapped, so ``long`` holds the latitude."""
    gridded = rain_log.withColumns(cell_columns(lat="long", lon="lat"))
    return gridded.select(*CELL_DATE_KEY, "append_seq", "precipitation_mm")


def get_air_readings(air_log: DataFrame) -> DataFrame:
    """Map the PM2.5 log to grid cells."""
    return air_log.withColumns(cell_columns(*CELL_KEY)).select(
        *CELL_DATE_KEY, "append_seq", "pm2_5"
    )


def aggregate_cell_days(
    tickets: DataFrame | None = None,
    rain_log: DataFrame | None = None,
    air_log: DataFrame | None = None,
) -> DataFrame:
    """Return one row per cell and date that occurs in any of the given tables.

    `tickets` adds ``n_tickets``. `rain_log` adds the last appended ``precipitation_mm``, and
    ``rain_total`` (in millionths) and ``rain_count`` over all its non-null rows. `air_log` adds
    ``has_air`` and the last appended ``pm2_5``.

    The tables are unioned and aggregated rather than joined. This takes one shuffle, in which each
    task writes at most one row per cell and date.
    """
    sources, aggregations = [], []
    if tickets is not None:
        sources.append(
            get_located_tickets(tickets).select(
                *CELL_DATE_KEY, F.lit(True).alias("ticket")
            )
        )
        aggregations.append(F.count("ticket").alias("n_tickets"))
    if rain_log is not None:
        sources.append(
            get_rain_readings(rain_log).withColumnRenamed("append_seq", "rain_seq")
        )
        aggregations += [
            F.max_by("precipitation_mm", "rain_seq").alias("precipitation_mm"),
            F.sum(to_millionths("precipitation_mm")).alias("rain_total"),
            F.count("precipitation_mm").alias("rain_count"),
        ]
    if air_log is not None:
        sources.append(
            get_air_readings(air_log).withColumnRenamed("append_seq", "air_seq")
        )
        aggregations += [
            (F.count("air_seq") > 0).alias("has_air"),
            F.max_by("pm2_5", "air_seq").alias("pm2_5"),
        ]
    return union_all(sources).groupBy(*CELL_DATE_KEY).agg(*aggregations)


def trailing_rain(lookback_days: int) -> tuple[Column, Column]:
    """Return window expressions for the trailing mean and count of rain readings.

    They apply to the output of `aggregate_cell_days`, which has one row per cell and date, so the
    window size is bounded by the date range rather than the data volume.
    """
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(F.unix_date("date"))
    lookback_window = cell_window.rangeBetween(-lookback_days, 0)
    count = F.sum("rain_count").over(lookback_window)
    return mean_of_millionths(F.sum("rain_total").over(lookback_window), count), count


def build_daily_weather(
    rain_log: DataFrame,
    air_log: DataFrame,
    lookback_days: int,
    tickets: DataFrame | None = None,
) -> DataFrame:
    """Return `aggregate_cell_days` with the unrounded trailing mean, ``avg_precipitation_7days``.

    Passing `tickets` adds their dates, which get a mean even if they have no reading of their own.
    """
    mean, _ = trailing_rain(lookback_days)
    return aggregate_cell_days(tickets, rain_log, air_log).withColumn(
        "avg_precipitation_7days", mean
    )


def compute_trailing_rain_means(
    tickets: DataFrame, rain_log: DataFrame, lookbacks: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute the trailing mean rainfall of each ticket cell and date, one row per lookback."""
    means = [F.struct(F.lit(days), *trailing_rain(days)) for days in lookbacks]
    cell_days = aggregate_cell_days(tickets, rain_log).withColumn(
        "means", F.array(*means)
    )
    return cell_days.filter(F.col("n_tickets") > 0).select(
        *CELL_DATE_KEY,
        F.inline("means").alias("lookback_days", "avg_precipitation", "n_readings")
    )


def join_rain_lookback(
    tickets: DataFrame, rain_log: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Left join each ticket cell and date to the rain readings in its lookback window.

    Dates are binned by the window length, and each reading is replicated to the one or two bins it
    can match. This turns the range join into an equi-join with few non-matching candidate pairs.
    """

    def get_date_bin(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (lookback_days + 1))

    def explode_bins(readings: DataFrame) -> DataFrame:
        bins = F.sequence(
            get_date_bin(F.col("date")), get_date_bin(F.date_add("date", lookback_days))
        )
        renames = {
            "rounded_lat": "rain_lat",
            "rounded_lon": "rain_lon",
            "date": "rain_date",
        }
        return readings.withColumn("block", F.explode(bins)).withColumnsRenamed(renames)

    cell_days = get_located_tickets(tickets).select(*CELL_DATE_KEY).distinct()
    rain = get_rain_readings(rain_log)
    join_condition = [
        F.col("rounded_lat") == F.col("rain_lat"),
        F.col("rounded_lon") == F.col("rain_lon"),
        get_date_bin(F.col("date")) == F.col("block"),
        F.datediff("date", "rain_date").between(0, lookback_days),
    ]
    # An outer join cannot split a skewed partition on the readings side; an inner join can.
    matched = cell_days.join(explode_bins(rain), join_condition)
    unmatched = cell_days.join(
        explode_bins(rain.select(*CELL_DATE_KEY).distinct()),
        join_condition,
        "left_anti",
    )
    joined = union_all([matched, unmatched])
    return joined.select(*CELL_DATE_KEY, "append_seq", "rain_date", "precipitation_mm")


def aggregate_to_coarse_grid(
    tickets: DataFrame, rain_log: DataFrame, air_log: DataFrame
) -> DataFrame:
    """Count tickets and average the latest readings per 0.1-degree cell and date."""
    return (
        aggregate_cell_days(tickets, rain_log, air_log)
        .groupBy(
            round_half_away("rounded_lat", 1).alias("coarse_lat"),
            round_half_away("rounded_lon", 1).alias("coarse_lon"),
            "date",
        )
        .agg(
            F.sum("n_tickets").alias("n_tickets"),
            exact_mean("precipitation_mm").alias("precipitation_mm"),
            exact_mean("pm2_5").alias("pm2_5"),
        )
    )
