"""Parse the holiday calendar from yearly HTML pages and flag the weeks that contain a holiday."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.config import WeekRule
from ticketgrid.functions.dates import parse_month_day, week_start
from ticketgrid.functions.html import (
    cell_text,
    extract_first_table,
    row_cells,
    extract_table_rows,
)
from ticketgrid.operators.relational import with_optimization_barrier, latest_per_key

# A calendar row has at least a weekday, a day, a name and a holiday type.
_MIN_CELLS, _DAY_CELL, _NAME_CELL = 4, 1, 2


def with_holiday_flag(
    df: DataFrame,
    holidays: DataFrame,
    week_rule: WeekRule = "sun_sat",
    flag_column: str = "holiday_this_week",
) -> DataFrame:
    """Flag whether any holiday falls in the week of each row's ``date``, without duplicating rows.

    The calendar is first deduplicated to one row per week, which is small enough for adaptive
    execution to broadcast.
    """
    weeks = holidays.select(
        week_start(F.col("holiday_date"), week_rule).alias("_holiday_week")
    )
    same_week = week_start(F.col("date"), week_rule) == F.col("_holiday_week")
    joined = df.join(weeks.distinct(), same_week, "left")
    return joined.withColumn(flag_column, F.isnotnull("_holiday_week")).drop(
        "_holiday_week"
    )


def filter_holiday_weeks(
    df: DataFrame, holidays: DataFrame, week_rule: WeekRule = "sun_sat"
) -> DataFrame:
    """Return the rows whose ``date`` falls in the same week as a holiday."""
    return (
        with_holiday_flag(df, holidays, week_rule, "_flag")
        .filter("_flag")
        .drop("_flag")
    )


def extract_first_table_rows(pages: DataFrame) -> DataFrame:
    """Return one row per ``tr`` of each page's first table, with ``row_no`` and ``cells`` text."""
    rows = extract_table_rows(extract_first_table(F.col("body")))
    exploded = pages.select("*", F.posexplode(rows).alias("row_no", "cells")).drop(
        "body"
    )
    return exploded.withColumn(
        "cells", F.transform(row_cells(F.col("cells")), cell_text)
    )


def read_year_pages(pages: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return the latest page per place and year, with either its ``entries`` or its ``problem``.

    Pages are parsed before deduplication, so their entries are shuffled instead of their bodies.
    """
    pages_in_range = pages.filter(F.col("year").between(first_year, last_year))
    status = F.col("status")
    tables = with_optimization_barrier(
        pages_in_range,
        "table",
        F.when(status == 200, extract_first_table(F.col("body"))),
    )
    error = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "bad_status")
        .when(F.isnull("table") | (F.col("table") == ""), "no_table")
    )
    rows = F.transform(extract_table_rows(F.col("table")), row_cells)
    data_rows = F.filter(
        rows, lambda cells, row_no: (row_no > 0) & (F.size(cells) >= _MIN_CELLS)
    )
    parsed = tables.withColumns(
        {"problem": error, "entries": F.transform(data_rows, _parse_entry)}
    )
    summary = parsed.select("place", "year", "page_id", "status", "problem", "entries")
    return latest_per_key(summary, ["place", "year"], ["page_id"])


def extract_calendar_entries(year_pages: DataFrame) -> DataFrame:
    """Explode `read_year_pages` output into holidays. An unparseable day gives a null date."""
    entries = year_pages.select("place", "year", F.inline("entries"))
    holiday_date = parse_month_day(F.col("year"), F.col("day"))
    return entries.select(
        "place", "year", holiday_date.alias("holiday_date"), "holiday_name"
    )


def find_missing_pages(pages: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return each place and year with no usable calendar, with its ``problem`` and latest page."""
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    expected = pages.select("place").distinct().withColumn("year", years)
    latest_pages = read_year_pages(pages, first_year, last_year).drop("entries")
    error = F.when(F.isnull("page_id"), "never_fetched").otherwise(F.col("problem"))
    joined = expected.join(latest_pages, ["place", "year"], "left").withColumn(
        "problem", error
    )
    return joined.filter(F.isnotnull("problem"))


def _parse_entry(cells: Column) -> Column:
    return F.struct(
        cell_text(cells[_DAY_CELL]).alias("day"),
        cell_text(cells[_NAME_CELL]).alias("holiday_name"),
    )
