"""Jobs that fetch raw service responses and persist them unmodified as they arrive.

After an interruption, each job resumes from the last persisted batch of responses.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import CALENDAR_PLACES, CALENDAR_YEARS, COLLECTION_PERIOD, Period
from ticketgrid.operators.cells import count_tickets_by_cell
from ticketgrid.operators.feeds import AIR, FEEDS, summarize_cell_outcomes
from ticketgrid.operators.relational import union_all
from ticketgrid.results import JobResult, RowCounter, finish_job
from ticketgrid.runtime import checkpoint, run_concurrently, new_scratch_path
from ticketgrid.schemas import CELL_KEY, STAGED_TICKETS
from ticketgrid.sources.answers import (
    open_weather_response_log,
    open_calendar_response_log,
)
from ticketgrid.sources.csv_files import materialize_csv
from ticketgrid.sources.loads import AppendTable
from ticketgrid.sources.services import CALENDAR_FEED, RecordedService, Service
from ticketgrid.sources.tables import Source, read_table, write_table

# Place names, or a DataFrame with a ``place`` column.
Places = Sequence[str] | DataFrame


def fetch_answers(
    spark: SparkSession,
    tickets: Source,
    service: Service,
    table: str,
    period: Period = COLLECTION_PERIOD,
) -> JobResult:
    """Fetch and store both feeds' raw responses for ticket cells with no response in `table` yet.

    Failed lookups are stored too.
    """
    response_log = open_weather_response_log(spark, table)
    cells = checkpoint(_read_ticket_cells(spark, tickets))
    for feed in FEEDS:
        response_log.fetch(service, feed.name, feed.requests(cells, period))
    return JobResult(response_log.table.read())


def fetch_with_retries(
    spark: SparkSession,
    tickets: Source,
    service: Service,
    folder: str,
    period: Period = COLLECTION_PERIOD,
    max_attempts: int = 3,
) -> JobResult:
    """Fetch both feeds for every ticket cell, retrying lookups with a non-200 status.

    Writes all responses to ``FOLDER/answers`` and lookups that exhaust their retries to
    ``FOLDER/dead_letters``. Returns each lookup's number of ``attempts``, whether it ``succeeded``
    and, if so, its ``response_id``.
    """
    response_log = open_weather_response_log(spark, f"{folder}/answers")
    cells = checkpoint(_read_ticket_cells(spark, tickets))
    succeeded = F.col("outcome") == "ok"
    is_last_attempt = F.col("attempt") == max_attempts
    pending = {feed.name: feed.requests(cells, period) for feed in FEEDS}
    for attempt in range(1, max_attempts + 1):
        for feed_name, requests in pending.items():
            responses = response_log.fetch(
                service, feed_name, requests, attempt=attempt
            )
            pending[feed_name] = responses.filter(~succeeded).select(requests.columns)
    all_responses = response_log.table.read()
    write_table(
        all_responses.filter(is_last_attempt & ~succeeded).drop("body"),
        f"{folder}/dead_letters",
    )
    return JobResult(
        all_responses.filter(succeeded | is_last_attempt).select(
            "feed",
            *CELL_KEY,
            F.col("attempt").alias("attempts"),
            succeeded.alias("succeeded"),
            F.when(succeeded, F.col("response_id")).alias("response_id"),
        )
    )


def load_recorded_service(spark: SparkSession, table: str) -> RecordedService:
    """Build a service that returns the latest response stored in `table` for each lookup."""
    responses = open_weather_response_log(spark, table).table.read()
    return RecordedService(
        {
            feed.name: _to_responses(responses.filter(F.col("feed") == feed.name))
            for feed in FEEDS
        }
    )


def backfill_air(
    spark: SparkSession,
    tickets: Source,
    service: Service,
    output_path: str,
    failures_path: str,
    period: Period | None = None,
) -> JobResult:
    """Overwrite `output_path` with every ticket cell's daily mean PM2.5 as CSV.

    Makes one request per cell and stores live responses in ``OUTPUT_PATH-answers``. Cells that
    failed or returned no data are written to the table at `failures_path`. If no cell returned
    data, `output_path` is left unchanged. `period` limits the dates requested and retained.
    """
    response_log = open_weather_response_log(
        spark, f"{output_path.rstrip('/')}-answers"
    )
    run_id = response_log.open_run()
    requests = AIR.requests(
        _read_ticket_cells(spark, tickets), period or COLLECTION_PERIOD
    )
    responses = response_log.fetch_if_live(service, AIR.name, requests, run_id)
    daily_readings = write_table(
        AIR.daily(responses, period), new_scratch_path(spark, "air-days")
    )
    daily_means = daily_readings.filter(F.isnotnull("date")).select(
        "date", F.col("value").alias("pm2_5"), *CELL_KEY
    )
    counter = RowCounter()
    failed_cells = counter.watch(
        "failed_cells",
        summarize_cell_outcomes(daily_readings).filter("n_rows = 0").drop("n_rows"),
    )
    output_df, _ = run_concurrently(
        spark,
        lambda: (
            daily_means
            if daily_means.isEmpty()
            else materialize_csv(daily_means, output_path)
        ),
        lambda: write_table(failed_cells, failures_path),
    )
    if service.is_live:
        response_log.close_run(run_id)
    return finish_job("backfill PM2.5", output_df, **counter.counts())


def fetch_pages(
    spark: SparkSession,
    service: Service,
    table: str,
    places: Places = CALENDAR_PLACES,
    years: tuple[int, int] = CALENDAR_YEARS,
) -> JobResult:
    """Append a calendar page per place and year in the range to `table`, and return the new pages.

    Pages from earlier runs are retained and have lower ids.
    """
    response_log = open_calendar_response_log(spark, table)
    run_id = response_log.open_run()
    pages = response_log.fetch(
        service, CALENDAR_FEED, _build_page_requests(spark, places, years), run_id
    )
    response_log.close_run(run_id)
    return JobResult(pages)


def fetch_live(
    spark: SparkSession,
    tickets: Source,
    service: Service,
    folder: str,
    period: Period = COLLECTION_PERIOD,
    places: Places = CALENDAR_PLACES,
    years: tuple[int, int] = CALENDAR_YEARS,
) -> JobResult:
    """Fetch both feeds for every ticket cell, then the calendar pages, under a shared rate limit.

    Feed responses are written to ``FOLDER/answers``. Each run also appends to the sibling tables
    ``rain_responses``, ``air_responses`` and ``holiday_pages``, which downstream jobs read as
    recorded input.
    """
    response_log = open_weather_response_log(spark, f"{folder}/answers")
    cells = checkpoint(_read_ticket_cells(spark, tickets))
    run_id, response_dfs = response_log.open_run(), []
    for feed in FEEDS:
        response_dfs.append(
            response_log.fetch(service, feed.name, feed.requests(cells, period), run_id)
        )
        responses = _to_responses(response_dfs[-1])
        schema = replace(feed.responses, columns=dict(responses.dtypes))
        AppendTable(spark, f"{folder}/{schema.name}", schema).append(
            f"run{run_id}", responses
        )
    response_dfs.append(
        fetch_pages(spark, service, f"{folder}/holiday_pages", places, years).rows
    )
    response_log.close_run(run_id)
    return JobResult(union_all(response_dfs))


def _read_ticket_cells(spark: SparkSession, tickets: Source) -> DataFrame:
    return count_tickets_by_cell(read_table(spark, tickets, STAGED_TICKETS)).select(
        *CELL_KEY
    )


def _build_page_requests(
    spark: SparkSession, places: Places, years: tuple[int, int]
) -> DataFrame:
    if not isinstance(places, DataFrame):
        places = spark.range(1, numPartitions=1).select(
            F.explode(F.lit([*places])).alias("place")
        )
    year = F.explode(F.lit([*range(years[0], years[1] + 1)]).cast("array<int>"))
    place_years = places.select("place").distinct().withColumn("year", year)
    request = F.concat_ws("/", "place", "year")
    return place_years.withColumns({"feed": F.lit(CALENDAR_FEED), "request": request})


def _to_responses(log_df: DataFrame) -> DataFrame:
    cell_exprs = ["rounded_lat AS lat", "rounded_lon AS lon"]
    return log_df.selectExpr(
        "answer_id AS response_id", *cell_exprs, "fetched_at", "status", "body"
    )
