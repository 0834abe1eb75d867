"""Weather consumers that read a topic of cells and write daily readings to a log and keyed store."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import COLLECTION_PERIOD, Period
from ticketgrid.functions.keys import build_reading_key
from ticketgrid.operators.cells import decode_messages
from ticketgrid.operators.feeds import Feed, summarize_cell_outcomes
from ticketgrid.operators.relational import lookup_join, plan_fan_out
from ticketgrid.runtime import run_concurrently
from ticketgrid.schemas import CELL_KEY, CELL_COLUMNS, CELL_MESSAGES, DatasetSchema
from ticketgrid.sources.answers import open_weather_response_log
from ticketgrid.sources.loads import AppendTable, KeyedTable
from ticketgrid.sources.services import Service
from ticketgrid.sources.topics import Topic
from ticketgrid.streaming.runner import (
    RunningJob,
    with_cached_batch,
    start_foreach_batch,
)

# With this many messages for one cell, a task writes about a million log rows.
_MESSAGES_PER_SLICE = 1024

_FETCHED = DatasetSchema(
    "fetched",
    {
        "append_seq": "bigint",
        **CELL_COLUMNS,
        "status": "int",
        "failure": "string",
        "date": "date",
        "value": "double",
    },
)
_OUTCOMES = DatasetSchema(
    "outcomes",
    {
        "message_id": "bigint",
        "value": "string",
        "outcome": "string",
        "n_rows": "bigint",
        "status": "int",
        "failure": "string",
    },
)
_DECODED = DatasetSchema(
    "decoded",
    {
        "message_id": "bigint",
        "ok": "boolean",
        "lat": "double",
        "lon": "double",
        **CELL_COLUMNS,
    },
)


@dataclass(frozen=True)
class WeatherConsumer:
    """Expands each cell message into one feed's daily readings.

    Attributes:
        feed: The weather feed to collect.
        service: The response source, queried once per distinct cell in a micro-batch. Live
            responses are persisted to ``FOLDER/answers`` as they arrive and are never refetched.
        folder: Directory for this consumer's checkpoint and tables, so it runs independently.
        store: The keyed store, which consumers of different feeds may share.
        period: The date range to request and keep. If omitted, the default collection period is
            requested and every date in the response is kept.
    """

    spark: SparkSession
    feed: Feed
    service: Service
    folder: str
    store: KeyedTable
    period: Period | None = None

    @cached_property
    def log(self) -> AppendTable:
        """The CSV log, with one row per message and date. ``append_seq`` increases per batch."""
        schema = replace(
            self.feed.log, columns={"message_id": "bigint", **self.feed.log.columns}
        )
        return AppendTable(self.spark, f"{self.folder}/log", schema, "csv")

    @cached_property
    def outcomes(self) -> AppendTable:
        """The table of each message's outcome ('stored', 'no_data', 'bad_message') and row count."""
        return AppendTable(self.spark, f"{self.folder}/outcomes", _OUTCOMES)

    @cached_property
    def _fetched(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/fetched", _FETCHED)

    def set_aside(self) -> DataFrame:
        """Return invalid messages and failed fetches, with the original payload and the reason."""
        return self.outcomes.read().filter("outcome != 'stored'")

    def readings(self) -> DataFrame:
        """Return one log row per batch, cell and date, read from Parquet instead of the CSV log."""
        daily = self._fetched.read().filter(F.isnotnull("date"))
        with_coords = daily.withColumns(
            {"lat": F.col(CELL_KEY[0]), "lon": F.col(CELL_KEY[1])}
        )
        return with_coords.withColumns(self.feed.log_columns())

    def start(self, topic: Topic, every: str | None = None) -> RunningJob:
        """Consume the topic from the last checkpoint, or from the earliest message if none exists."""
        messages = decode_messages(topic.subscribe(self.spark))
        query = start_foreach_batch(
            messages, with_cached_batch(self._consume), self.folder, every
        )
        return RunningJob(query, self.log.read)

    def _consume(self, load_name: str, messages: DataFrame) -> bool:
        valid_messages = messages.filter("ok").select(
            "message_id", "lat", "lon", *CELL_KEY
        )
        fetched, join_to_messages = run_concurrently(
            self.spark,
            partial(
                self._fetch, load_name, valid_messages.select(*CELL_KEY).distinct()
            ),
            partial(
                plan_fan_out,
                valid_messages,
                CELL_KEY,
                "message_id",
                _MESSAGES_PER_SLICE,
            ),
        )
        readings = fetched.filter(F.isnotnull("date")).drop("status", "failure")

        def write_readings() -> None:
            if not readings.isEmpty():
                keyed_readings = readings.withColumn(
                    "key", build_reading_key(self.feed.name)
                )
                run_concurrently(
                    self.spark,
                    lambda: self._append_to_log(load_name, join_to_messages(readings)),
                    lambda: self.store.upsert(load_name, keyed_readings),
                )

        run_concurrently(
            self.spark,
            write_readings,
            partial(self._account, load_name, messages, fetched),
        )
        return True

    def _fetch(self, load_name: str, cells: DataFrame) -> DataFrame:
        """Fetch and persist the cells' readings so that all sinks and retries see the same data."""
        if not self._fetched.has(load_name):
            requests = self.feed.requests(cells, self.period or COLLECTION_PERIOD)
            response_log = open_weather_response_log(
                self.spark, f"{self.folder}/answers/{load_name}"
            )
            responses = response_log.fetch_if_live(
                self.service, self.feed.name, requests
            )
            append_seq = F.lit(self._fetched.shelves.next_number()).cast("bigint")
            daily = self.feed.daily(responses, self.period)
            self._fetched.append(load_name, daily.withColumn("append_seq", append_seq))
        return self._fetched.read(load_name)

    def _append_to_log(self, load_name: str, df: DataFrame) -> None:
        # Cast to string so the timestamp is formatted once instead of per row by the CSV writer.
        audit_columns = {"appended_at": F.localtimestamp().cast("string")}
        self.log.append(
            load_name, df.withColumns(self.feed.log_columns() | audit_columns)
        )

    def _account(self, load_name: str, messages: DataFrame, fetched: DataFrame) -> None:
        n_rows = F.coalesce("n_rows", F.lit(0))
        outcome = (
            F.when(n_rows > 0, "stored")
            .when(F.col("ok"), "no_data")
            .otherwise("bad_message")
        )
        joined = lookup_join(
            messages, summarize_cell_outcomes(fetched), CELL_KEY, "left"
        )
        self.outcomes.append(
            load_name, joined.withColumns({"outcome": outcome, "n_rows": n_rows})
        )


def dead_letters(spark: SparkSession, folder: str) -> AppendTable:
    """Open the dead-letter table of raw messages rejected by `start_decoding`."""
    return AppendTable(spark, f"{folder}/dead_letters", CELL_MESSAGES)


def start_decoding(
    spark: SparkSession, topic: Topic, folder: str, every: str | None = None
) -> RunningJob:
    """Validate a topic's messages without fetching data, and dead-letter the invalid ones."""
    decoded_table = AppendTable(spark, f"{folder}/decoded", _DECODED)
    dead_letter_table = dead_letters(spark, folder)

    def write_batch(load_name: str, messages: DataFrame) -> bool:
        run_concurrently(
            spark,
            lambda: decoded_table.append(load_name, messages),
            lambda: dead_letter_table.append(load_name, messages.filter("NOT ok")),
        )
        return True

    messages = decode_messages(topic.subscribe(spark))
    return RunningJob(
        start_foreach_batch(messages, with_cached_batch(write_batch), folder, every),
        decoded_table.read,
    )
