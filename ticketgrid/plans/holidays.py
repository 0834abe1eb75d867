"""Jobs that parse yearly calendar pages into holidays per place and build features from them."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import CALENDAR_YEARS
from ticketgrid.operators.enrichment import enrich
from ticketgrid.operators.holidays import extract_calendar_entries, read_year_pages
from ticketgrid.plans.features import Context
from ticketgrid.results import JobResult, RowCounter, finish_job
from ticketgrid.runtime import checkpoint, run_concurrently
from ticketgrid.schemas import HOLIDAY_PAGES, STAGED_TICKETS
from ticketgrid.sources.csv_files import materialize_csv
from ticketgrid.sources.tables import Source, read_table, write_table


def build_calendar(
    spark: SparkSession,
    pages: Source,
    output_path: str,
    failures_path: str,
    first_year: int = CALENDAR_YEARS[0],
    last_year: int = CALENDAR_YEARS[1],
    *,
    single_file: bool = False,
) -> JobResult:
    """Overwrite `output_path` with the holidays from the latest page per place and year, as CSV.

    Pages that failed or have no HTML table yield no holidays and are written to the table at
    `failures_path`.
    """
    raw_pages = read_table(spark, pages, HOLIDAY_PAGES, spread=True)
    year_pages = checkpoint(read_year_pages(raw_pages, first_year, last_year))
    counter = RowCounter()
    failed_pages = counter.watch(
        "failed_pages", year_pages.filter(F.isnotnull("problem")).drop("entries")
    )
    output_df, _ = run_concurrently(
        spark,
        lambda: materialize_csv(
            extract_calendar_entries(year_pages), output_path, single_file=single_file
        ),
        lambda: write_table(failed_pages, failures_path),
    )
    return finish_job("build calendar", output_df, **counter.counts())


def enrich_from_pages(
    spark: SparkSession,
    tickets: Source,
    pages: Source,
    rain_log: Source,
    air_log: Source,
    folder: str,
    place: str | None = None,
    years: tuple[int, int] = CALENDAR_YEARS,
) -> JobResult:
    """Write ``FOLDER/calendar`` for all places and ``FOLDER/features`` using one place's holidays.

    `place` defaults to the first place in code point order that has a dated holiday, and is
    recorded in the ``calendar_place`` column. If there is none, no week is flagged as a holiday
    week. Pages that yield no calendar are listed in ``FOLDER/failed_pages``.
    """
    calendar = build_calendar(
        spark, pages, f"{folder}/calendar", f"{folder}/failed_pages", *years
    )
    dated_holidays = calendar.rows.filter(F.isnotnull("holiday_date"))
    if place is None:
        (place,) = dated_holidays.agg(F.min("place")).first()
    context = Context(dated_holidays, rain_log, air_log, place).read(spark)
    features = enrich(read_table(spark, tickets, STAGED_TICKETS), *context)
    features_with_place = features.withColumn(
        "calendar_place", F.lit(place).cast("string")
    )
    return JobResult(
        materialize_csv(features_with_place, f"{folder}/features"), calendar.figures
    )
