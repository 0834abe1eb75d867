"""Maintenance operators for the rain and PM2.5 logs and the keyed reading store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketgrid.config import COLLECTION_PERIOD, Period
from ticketgrid.functions.grid import cell_columns
from ticketgrid.functions.keys import parse_reading_key, build_reading_key
from ticketgrid.operators.cells import get_located_tickets
from ticketgrid.operators.context import get_air_readings, get_rain_readings
from ticketgrid.operators.feeds import AIR, RAIN, Feed
from ticketgrid.operators.relational import latest_per_key, with_row_index, union_all
from ticketgrid.schemas import CELL_KEY, CELL_DATE_KEY


def repair_axes(rain_log: DataFrame) -> DataFrame:
    """Fix the rain log's swapped axes, setting ``cell_changed`` where the stored cell differs."""
    cell = cell_columns(lat="long", lon="lat")
    cell_changed = F.struct(*CELL_KEY) != F.struct(
        *[value.alias(name) for name, value in cell.items()]
    )
    repaired_columns = {
        "lat": F.col("long"),
        "long": F.col("lat"),
        **cell,
        "cell_changed": cell_changed,
    }
    return rain_log.withColumns(repaired_columns).select(
        "append_seq",
        "date",
        "lat",
        "long",
        *CELL_KEY,
        "precipitation_mm",
        "cell_changed",
    )


def union_readings(rain_log: DataFrame, air_log: DataFrame) -> DataFrame:
    """Union both logs in long format: ``metric``, cell, ``date``, ``append_seq`` and ``value``."""
    return union_all(
        readings.withColumn("metric", F.lit(feed.name)).withColumnRenamed(
            feed.measure, "value"
        )
        for feed, readings in [
            (RAIN, get_rain_readings(rain_log)),
            (AIR, get_air_readings(air_log)),
        ]
    )


def compact(rain_log: DataFrame, air_log: DataFrame) -> DataFrame:
    """Return the latest value per metric, cell and date, with write and distinct value counts."""
    return (
        union_readings(rain_log, air_log)
        .groupBy("metric", *CELL_DATE_KEY)
        .agg(
            F.max_by("value", "append_seq").alias("value"),
            F.count("*").alias("n_writes"),
            F.count_distinct("value").alias("n_values"),
        )
    )


def find_missing_ranges(
    rain_log: DataFrame, air_log: DataFrame, period: Period = COLLECTION_PERIOD
) -> DataFrame:
    """Return the contiguous date ranges in `period` that have no value, for each cell in a log.

    Each cell's covered dates are collected into a set, whose size is bounded by the period. The
    days just outside the period are added as sentinels, and gaps are found by comparing
    consecutive dates in sorted order.
    """
    in_period = F.col("date").between(period.first, period.last)
    covered_dates = F.collect_set(
        F.when(F.isnotnull("value") & in_period, F.col("date"))
    )
    sentinel_dates = F.array(
        F.date_sub(F.lit(period.first), 1), F.date_add(F.lit(period.last), 1)
    )
    grouped = union_readings(rain_log, air_log).groupBy(
        F.col("metric").alias("feed"), *CELL_KEY
    )
    cell_dates = grouped.agg(
        F.sort_array(F.concat(covered_dates, sentinel_dates)).alias("dates")
    )
    date_pairs = F.arrays_zip("dates", F.slice("dates", 2, F.size("dates")))
    intervals = cell_dates.select(
        "feed", *CELL_KEY, F.inline(date_pairs).alias("before", "after")
    )
    n_days = F.datediff("after", "before") - 1
    return intervals.filter(n_days > 0).select(
        "feed",
        *CELL_KEY,
        F.date_add("before", 1).alias("first_date"),
        F.date_sub("after", 1).alias("last_date"),
        n_days.alias("n_days"),
    )


def unfetched_cells(
    tickets: DataFrame, rain_log: DataFrame, air_log: DataFrame
) -> DataFrame:
    """Return the ticket cells that are missing from at least one log."""
    metric = F.col("metric")
    ticket_rows = get_located_tickets(tickets).select(
        *CELL_KEY, F.lit("ticket").alias("metric")
    )
    return (
        union_all(
            [ticket_rows, union_readings(rain_log, air_log).select(*CELL_KEY, "metric")]
        )
        .groupBy(*CELL_KEY)
        .agg(
            F.every(metric != RAIN.name).alias("needs_rain"),
            F.every(metric != AIR.name).alias("needs_air"),
            F.count_if(metric == "ticket").alias("n_tickets"),
        )
        .filter("n_tickets > 0 AND (needs_rain OR needs_air)")
    )


def find_rain_changes(fetched: DataFrame, rain_log: DataFrame) -> DataFrame:
    """Compare the latest `extract_rain_readings` value per cell and date against the log.

    Returns the non-null readings that are missing from the log ('new') or differ ('revised').
    """
    logged = get_rain_readings(rain_log).withColumnRenamed("precipitation_mm", "logged")
    return (
        union_all([fetched, logged])
        .groupBy(*CELL_DATE_KEY)
        .agg(
            F.max_by("precipitation_mm", "response_id").alias("precipitation_mm"),
            F.max_by("logged", "append_seq").alias("logged"),
            F.when(F.count("append_seq") == 0, "new")
            .otherwise("revised")
            .alias("reason"),
        )
        .filter(
            "precipitation_mm IS NOT NULL AND precipitation_mm IS DISTINCT FROM logged"
        )
        .drop("logged")
    )


def _get_non_null_days(feed: Feed, log: DataFrame) -> DataFrame:
    readings = get_rain_readings(log) if feed is RAIN else get_air_readings(log)
    return readings.filter(F.isnotnull(feed.measure)).select(
        *CELL_DATE_KEY, F.lit(1).alias("logged")
    )


def find_cells_with_gaps(
    tickets: DataFrame, feed: Feed, log: DataFrame, period: Period, lookback_days: int
) -> DataFrame:
    """Return cells missing a value for a date in both `period` and a ticket's lookback window."""
    start_date = F.date_sub("date", lookback_days)
    end_date = F.col("date")
    logged_days = _get_non_null_days(feed, log).filter(
        end_date.between(period.first, period.last)
    )
    combined = union_all(
        [
            get_located_tickets(tickets).select(
                *CELL_DATE_KEY, F.lit(1).alias("wanted")
            ),
            logged_days,
        ]
    )
    cell_days = combined.groupBy(*CELL_DATE_KEY).agg(
        *[F.max(flag).alias(flag) for flag in ("wanted", "logged")]
    )
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(F.unix_date("date"))
    lookback_window = cell_window.rangeBetween(-lookback_days, 0)
    start_date = F.greatest(start_date, F.lit(period.first))
    end_date = F.least(end_date, F.lit(period.last))
    expected_days = F.datediff(end_date, start_date) + 1
    coverage = cell_days.withColumn(
        "lacking", expected_days - F.count("logged").over(lookback_window)
    )
    return coverage.filter("wanted = 1 AND lacking > 0").select(*CELL_KEY).distinct()


def get_backfill_readings(
    daily_values: DataFrame, feed: Feed, log: DataFrame
) -> DataFrame:
    """Return `Feed.daily` values as readings for the cells and dates with no value in the log."""
    readings = daily_values.select(*CELL_DATE_KEY, F.col("value").alias(feed.measure))
    valid_readings = readings.filter(F.isnotnull("date") & F.isnotnull(feed.measure))
    return valid_readings.join(
        _get_non_null_days(feed, log).distinct(), CELL_DATE_KEY, "left_anti"
    )


def to_log_rows(feed: Feed, readings: DataFrame, first_seq: int) -> DataFrame:
    """Convert readings to a feed's log schema, numbered from `first_seq`, with the current time."""
    log_columns = {
        "append_seq": F.col("offset") + first_seq,
        "lat": F.col("rounded_lon"),
        "long": F.col("rounded_lat"),
        "appended_at": F.localtimestamp(),
    }
    return (
        with_row_index(readings, "offset")
        .withColumns(log_columns)
        .select(*feed.log.columns)
    )


def build_upserts(feed: Feed, readings: DataFrame) -> DataFrame:
    """Return the latest ``value`` and its ``append_seq`` for each ``key`` in a feed's readings."""
    latest = latest_per_key(readings, CELL_DATE_KEY, ["append_seq"])
    key = build_reading_key(feed.name)
    value = F.col(feed.measure)
    return latest.select(key.alias("key"), value.alias("value"), "append_seq")


def decode_keys(store: DataFrame) -> DataFrame:
    """Parse each key into its metric, cell and date, which are null if the key is malformed."""
    parsed = store.withColumn("parts", parse_reading_key(F.col("key")))
    return parsed.select("key", "parts.*", "value")
