"""Join a stream of tickets with a stream of PM2.5 readings, regardless of arrival order.

Either side may arrive years late, so both are retained indefinitely. A stream-stream join would
permanently pin the state of a hot (cell, date) key to one task. Instead, both sides are stored as
tables, and each micro-batch joins its new rows in a batch plan that salts the currently hot keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.operators.cells import get_located_tickets
from ticketgrid.operators.context import get_air_readings
from ticketgrid.operators.relational import fan_out_join, lookup_join, union_all
from ticketgrid.runtime import checkpoint, run_concurrently
from ticketgrid.schemas import (
    AIR_LOG,
    CELL_COLUMNS,
    CELL_DATE_KEY,
    STAGED_TICKETS,
    DatasetSchema,
)
from ticketgrid.sources.loads import AppendTable
from ticketgrid.sources.tables import read_stream
from ticketgrid.streaming.runner import RunningJob, start_foreach_batch

_READING_COLUMNS = {"append_seq": "bigint", "pm2_5": "double"}
_READINGS = DatasetSchema(
    "readings", {**CELL_COLUMNS, "date": "date", **_READING_COLUMNS}
)
_TICKETS = DatasetSchema(
    "tickets",
    {**STAGED_TICKETS.columns, **CELL_COLUMNS, "arrival": "string", "place": "bigint"},
)
_PAIRS = DatasetSchema("pairs", {**STAGED_TICKETS.columns, **_READING_COLUMNS})


def start_ticket_air_join(
    spark: SparkSession,
    tickets_path: str,
    air_log_path: str,
    folder: str,
    slice_size: int = 100_000,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> RunningJob:
    """Join clean tickets to readings on cell and date, appending all matches to ``FOLDER/pairs``.

    Keys with more than `slice_size` tickets are salted across multiple tasks.
    """
    tickets, readings, pairs = (
        AppendTable(spark, f"{folder}/{schema.name}", schema)
        for schema in (_TICKETS, _READINGS, _PAIRS)
    )

    def write_batch(load_name: str, batch_df: DataFrame) -> bool:
        if pairs.has(load_name):
            return True
        metadata_columns = {
            "arrival": F.lit(load_name),
            "place": F.monotonically_increasing_id(),
        }
        run_concurrently(
            spark,
            lambda: tickets.append(
                load_name, batch_df.filter("is_ticket").withColumns(metadata_columns)
            ),
            lambda: readings.append(load_name, batch_df.filter("NOT is_ticket")),
        )
        new_tickets = tickets.read(load_name)
        new_readings = readings.read(load_name)
        prior_tickets = _filter_to_matching_cell_dates(
            new_readings, tickets.read().filter(F.col("arrival") != load_name)
        )
        join_inputs = [
            (new_tickets, _filter_to_matching_cell_dates(new_tickets, readings.read()))
        ]
        join_inputs.append((checkpoint(prior_tickets), new_readings))
        matched = (
            fan_out_join(*sides, CELL_DATE_KEY, "place", slice_size)
            for sides in join_inputs
        )
        pairs.append(load_name, union_all(matched))
        tickets.consolidate(load_name)
        readings.consolidate(load_name)
        return True

    streams = [
        get_located_tickets(
            read_stream(spark, tickets_path, STAGED_TICKETS, files_per_batch)
        ),
        get_air_readings(read_stream(spark, air_log_path, AIR_LOG, files_per_batch)),
    ]
    combined = union_all(
        df.withColumn("is_ticket", F.lit(df is streams[0])) for df in streams
    )
    return RunningJob(
        start_foreach_batch(combined, write_batch, folder, every), pairs.read
    )


def _filter_to_matching_cell_dates(
    new_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Semi-join stored rows to new rows on cell and date, scanning only the new rows' date range."""
    min_date, max_date = new_df.agg(F.min("date"), F.max("date")).first()
    in_range_df = stored_df.filter(
        F.col("date").between(F.lit(min_date), F.lit(max_date))
    )
    return lookup_join(
        in_range_df,
        new_df.select(*CELL_DATE_KEY).distinct(),
        CELL_DATE_KEY,
        "left_semi",
    )
