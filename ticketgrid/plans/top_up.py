"""Incremental backfill: fetch only the readings that tickets lack, then write the features."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import COLLECTION_PERIOD, DEFAULT_ENRICHMENT, Period
from ticketgrid.operators import enrichment, logs
from ticketgrid.operators.feeds import AIR, RAIN, Feed, summarize_cell_outcomes
from ticketgrid.operators.relational import with_row_index
from ticketgrid.plans.features import Context
from ticketgrid.results import JobResult
from ticketgrid.runtime import checkpoint, run_concurrently
from ticketgrid.schemas import STAGED_TICKETS
from ticketgrid.sources.answers import open_weather_response_log
from ticketgrid.sources.csv_files import materialize_csv
from ticketgrid.sources.loads import AppendTable
from ticketgrid.sources.services import Service
from ticketgrid.sources.tables import Source, read_table, write_table


def backfill_features(
    spark: SparkSession,
    tickets: Source,
    context: Context,
    service: Service,
    folder: str,
    period: Period = COLLECTION_PERIOD,
) -> JobResult:
    """Backfill the tickets' missing readings in both logs and overwrite ``FOLDER/features`` as CSV.

    Each feed is queried only for cells whose log is missing a date in `period` that a ticket needs.
    ``FOLDER/rain`` and ``FOLDER/pm25`` hold each feed's raw responses (``answers``), its
    ``failures`` and a working copy of its ``log``, to which every fetched value not already present
    is appended. Each feature row has a ``change`` relative to the input logs: 'inserted', 'updated'
    or 'unchanged'.

    Rerunning with the same folder resumes an interrupted run or, after a completed run, requests
    any remaining gaps.
    """
    tickets_df = read_table(spark, tickets, STAGED_TICKETS)
    holidays, rain_log, air_log = context.read(spark)
    response_logs = {
        feed: open_weather_response_log(spark, f"{folder}/{feed.name}/answers")
        for feed in (RAIN, AIR)
    }
    run_id = response_logs[RAIN].open_run()

    def backfill_log(
        feed: Feed, source_log: DataFrame, lookback_days: int
    ) -> DataFrame:
        log = _ensure_working_copy(feed, source_log, f"{folder}/{feed.name}/log")
        if not log.has(f"run{run_id}"):
            cells = logs.find_cells_with_gaps(
                tickets_df, feed, log.read(), period, lookback_days
            )
            responses = response_logs[feed].fetch(
                service, feed.name, feed.requests(cells, period), run_id
            )
            daily_readings = checkpoint(feed.daily(responses))
            write_table(
                summarize_cell_outcomes(daily_readings).filter("n_rows = 0"),
                f"{folder}/{feed.name}/failures",
            )
            (last_seq,) = log.read().agg(F.zeroifnull(F.max("append_seq"))).first()
            new_readings = logs.get_backfill_readings(daily_readings, feed, log.read())
            log.append(
                f"run{run_id}", logs.to_log_rows(feed, new_readings, last_seq + 1)
            )
        return log.read()

    backfilled_logs = run_concurrently(
        spark,
        lambda: backfill_log(RAIN, rain_log, DEFAULT_ENRICHMENT.lookback_days),
        lambda: backfill_log(AIR, air_log, 0),
    )
    features = enrichment.enrich_with_changes(
        tickets_df, holidays, backfilled_logs, (rain_log, air_log)
    )
    output_df = materialize_csv(features, f"{folder}/features")
    response_logs[RAIN].close_run(run_id)
    return JobResult(output_df)


def _ensure_working_copy(feed: Feed, source_log: DataFrame, path: str) -> AppendTable:
    columns = {
        name: dtype
        for name, dtype in feed.log.columns.items()
        if name in source_log.columns
    }
    log = AppendTable(source_log.sparkSession, path, replace(feed.log, columns=columns))
    if not log.has("given"):
        if dict(source_log.dtypes)["append_seq"] != "bigint":
            # A log ordered only by line position needs sequence numbers to support appends.
            source_log = with_row_index(
                source_log.orderBy("append_seq").drop("append_seq"), "append_seq"
            )
        log.append("given", source_log)
    return log
