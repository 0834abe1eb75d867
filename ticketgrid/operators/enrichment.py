"""Enrich cleaned tickets with a holiday flag, trailing rainfall and same-day PM2.5."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.config import DEFAULT_ENRICHMENT, EnrichmentOptions, Period
from ticketgrid.functions.grid import cell_columns
from ticketgrid.functions.numbers import round_half_away
from ticketgrid.operators.cells import with_cell
from ticketgrid.operators.context import (
    get_air_readings,
    build_daily_weather,
    get_rain_readings,
)
from ticketgrid.operators.holidays import with_holiday_flag
from ticketgrid.operators.relational import BROADCAST_ROWS, lookup_join, union_all
from ticketgrid.runtime import checkpoint
from ticketgrid.schemas import CELL_KEY, CELL_DATE_KEY, FEATURES, TICKET_COLUMNS

MEASURES = ["avg_precipitation_7days", "pm2_5"]


def deduplicate_with_counts(tickets: DataFrame) -> DataFrame:
    """Deduplicate tickets and add ``n_copies``, the number of occurrences of each."""
    return tickets.groupBy(*TICKET_COLUMNS).agg(F.count("*").alias("n_copies"))


def enrich(
    tickets: DataFrame,
    holidays: DataFrame,
    rain_log: DataFrame,
    air_log: DataFrame,
    options: EnrichmentOptions = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Build the twelve-column feature table.

    By default tickets are deduplicated, those with no PM2.5 row for their cell and date are
    dropped, and missing measures are filled with 0. Measures are rounded to two decimals.
    """
    tickets = tickets.select(*TICKET_COLUMNS)
    weather = build_weather_lookup(
        rain_log, air_log, options, None if options.require_air else tickets
    )
    prepared_tickets = tickets.distinct() if options.merge_duplicates else tickets
    return attach_context(prepared_tickets, holidays, weather, options)


def build_weather_lookup(
    rain_log: DataFrame,
    air_log: DataFrame,
    options: EnrichmentOptions = DEFAULT_ENRICHMENT,
    lookup_keys: DataFrame | None = None,
) -> DataFrame:
    """Build a lookup table of rounded weather measures, keyed by cell and date.

    It covers the cell-days in the logs or, if given, those in `lookup_keys`, which needs ``lat``,
    ``long`` and ``date`` columns. If PM2.5 is required, only cell-days with a PM2.5 row are kept.
    """
    cell_days = build_daily_weather(
        rain_log, air_log, options.lookback_days, lookup_keys
    )
    if lookup_keys is not None:
        cell_days = cell_days.filter(F.col("n_tickets") > 0)
    if options.require_air:
        cell_days = cell_days.filter("has_air")
    return cell_days.select(
        *CELL_DATE_KEY, *[round_half_away(m).alias(m) for m in MEASURES]
    )


def attach_context(
    tickets: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    options: EnrichmentOptions = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Join tickets to `build_weather_lookup` output and holidays, with at most one row per ticket.

    The date in the join key spreads a hot cell across partitions, and adaptive execution splits
    a single skewed date further. Any extra lookup columns follow the feature columns.
    """
    join_type = "inner" if options.require_air else "left"
    joined = lookup_join(with_cell(tickets), weather, CELL_DATE_KEY, join_type)
    if options.fill is not None:
        joined = joined.fillna(options.fill, MEASURES)
    extra_columns = [
        column for column in weather.columns if column not in CELL_DATE_KEY + MEASURES
    ]
    return with_holiday_flag(joined, holidays, options.week).select(
        *FEATURES.columns, *extra_columns
    )


def enrich_with_changes(
    tickets: DataFrame,
    holidays: DataFrame,
    logs: Sequence[DataFrame],
    previous_logs: Sequence[DataFrame],
) -> DataFrame:
    """Enrich tickets from the rain and PM2.5 `logs`, adding the ``change`` since `previous_logs`.

    It is 'inserted' if the previous logs produced no row, 'updated' if a measure differs, and
    'unchanged' otherwise. The comparison is made per cell and date, before the tickets are joined.
    """
    fill_value = DEFAULT_ENRICHMENT.fill
    current, previous = (
        build_weather_lookup(*pair).fillna(fill_value, MEASURES)
        for pair in (logs, previous_logs)
    )
    measures = F.struct(*MEASURES)
    joined = current.join(
        previous.select(*CELL_DATE_KEY, measures.alias("was")), CELL_DATE_KEY, "left"
    )
    change_type = F.when(F.isnull("was"), "inserted").when(
        F.col("was") == measures, "unchanged"
    )
    weather = joined.withColumn("change", change_type.otherwise("updated")).drop("was")
    return attach_context(tickets.select(*TICKET_COLUMNS).distinct(), holidays, weather)


def enrich_period(
    tickets: DataFrame,
    holidays: DataFrame,
    rain_log: DataFrame,
    air_log: DataFrame,
    period: Period,
    options: EnrichmentOptions = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Build the feature rows for a period, reading only its dates plus the rain lookback."""

    def in_period(days_before: int) -> Column:
        return F.col("date").between(
            F.date_sub(F.lit(period.first), days_before), period.last
        )

    rain = rain_log.filter(in_period(options.lookback_days))
    return enrich(
        tickets.filter(in_period(0)),
        holidays,
        rain,
        air_log.filter(in_period(0)),
        options,
    )


def enrich_affected(
    tickets: DataFrame,
    holidays: DataFrame,
    rain_log: DataFrame,
    air_log: DataFrame,
    is_late: Column,
    lookback_days: int = DEFAULT_ENRICHMENT.lookback_days,
    broadcast_limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Recompute the feature rows for the cells and dates affected by late-arriving readings.

    `is_late` selects those readings from both logs. A PM2.5 reading affects its own date; a rain
    reading also affects the dates whose lookback includes it. If at most `broadcast_limit` cells
    have late rows, the tickets and readings of all other cells are filtered out before any shuffle.
    """
    options = EnrichmentOptions(lookback_days=lookback_days)
    late_rain = get_rain_readings(rain_log.filter(is_late))
    late_air = get_air_readings(air_log.filter(is_late))
    late_cells = checkpoint(
        union_all([late_rain[CELL_KEY], late_air[CELL_KEY]]).distinct()
    )
    if late_cells.count() <= broadcast_limit:

        def filter_to_late_cells(df: DataFrame, lat: str, lon: str) -> DataFrame:
            gridded = df.withColumns(cell_columns(lat, lon))
            return gridded.join(F.broadcast(late_cells), CELL_KEY, "left_semi")

        tickets = filter_to_late_cells(tickets, "lat", "long")
        rain_log = filter_to_late_cells(rain_log, "long", "lat")
        air_log = filter_to_late_cells(air_log, *CELL_KEY)

    affected_dates = F.explode(F.sequence("date", F.date_add("date", lookback_days)))
    affected_keys = union_all(
        [
            late_rain.withColumn("date", affected_dates)[CELL_DATE_KEY],
            late_air[CELL_DATE_KEY],
        ]
    )
    weather = build_weather_lookup(
        rain_log, air_log, options, affected_keys.toDF("lat", "long", "date")
    )
    return attach_context(
        tickets.select(*TICKET_COLUMNS).distinct(), holidays, weather, options
    )


def build_cell_day_panel(
    tickets: DataFrame,
    holidays: DataFrame,
    rain_log: DataFrame,
    air_log: DataFrame,
    options: EnrichmentOptions = DEFAULT_ENRICHMENT,
) -> DataFrame:
    """Return the ticket count, holiday flag and unrounded measures per cell-day in `air_log`."""
    cell_days = build_daily_weather(
        rain_log, air_log, options.lookback_days, tickets
    ).filter("has_air")
    flagged = with_holiday_flag(cell_days, holidays, options.week)
    return flagged.select(*CELL_DATE_KEY, "n_tickets", "holiday_this_week", *MEASURES)


def build_funnel(
    tickets: DataFrame,
    rain_log: DataFrame,
    air_log: DataFrame,
    lookback_days: int = DEFAULT_ENRICHMENT.lookback_days,
) -> DataFrame:
    """Report how many tickets `enrich` deduplicates, drops and zero-fills in each district."""
    weather = build_weather_lookup(
        rain_log, air_log, EnrichmentOptions(lookback_days=lookback_days)
    )
    deduplicated = with_cell(deduplicate_with_counts(tickets))
    is_matched = F.col("matched")
    return (
        lookup_join(
            deduplicated,
            weather.withColumn("matched", F.lit(True)),
            CELL_DATE_KEY,
            "left",
        )
        .groupBy("district")
        .agg(
            F.sum("n_copies").alias("n_staged"),
            F.count("*").alias("n_distinct"),
            F.count_if(F.isnotnull("lat") & F.isnotnull("long")).alias("n_located"),
            F.count(is_matched).alias("n_features"),
            F.count_if(is_matched & F.isnull("avg_precipitation_7days")).alias(
                "n_rain_filled"
            ),
            F.count_if(is_matched & F.isnull("pm2_5")).alias("n_air_filled"),
        )
    )
