"""Raw response logs, persisted batch by batch so that an interruption loses at most one batch."""

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.operators.relational import with_row_index
from ticketgrid.runtime import checkpoint, new_scratch_path
from ticketgrid.schemas import CELL_COLUMNS, DatasetSchema
from ticketgrid.sources.files import exists, make_folder
from ticketgrid.sources.loads import AppendTable
from ticketgrid.sources.services import MAX_REQUEST_BATCH_SIZE, Service
from ticketgrid.sources.tables import write_table

_RESPONSE_LOG_COLUMNS = {
    "feed": "string",
    "request": "string",
    "url": "string",
    "attempt": "int",
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "status": "int",
    "outcome": "string",
    "error": "string",
    "body_chars": "int",
    "body": "string",
}
_WEATHER_RESPONSES = DatasetSchema(
    "answers", {"answer_id": "bigint", **CELL_COLUMNS, **_RESPONSE_LOG_COLUMNS}
)
_CALENDAR_RESPONSES = DatasetSchema(
    "pages",
    {"page_id": "bigint", "place": "string", "year": "int", **_RESPONSE_LOG_COLUMNS},
)


@dataclass(frozen=True)
class ResponseLog:
    """An append-only response table whose first column is an ID that increases across batches.

    Within a *run*, each request is sent once per attempt, even across job restarts. After a run
    is closed, the next one sends the requests again. Failures are logged like any other response.
    """

    table: AppendTable

    def open_run(self) -> int:
        """Return the ID of the run left open by an interrupted job, or a new run ID."""
        spark = self.table.spark
        return next(
            run_id
            for run_id in itertools.count()
            if not exists(spark, self._end(run_id))
        )

    def close_run(self, run_id: int) -> None:
        """Mark the run's responses as fully processed."""
        make_folder(self.table.spark, self._end(run_id))

    def _end(self, run_id: int) -> str:
        return f"{self.table.path}/_closed/{run_id}"

    def fetch(
        self,
        service: Service,
        feed: str,
        requests_df: DataFrame,
        run_id: int = 0,
        attempt: int = 1,
    ) -> DataFrame:
        """Send a feed's distinct requests not yet logged and return all the attempt's responses."""
        load_prefix = f"run{run_id}.{feed}.attempt{attempt}"
        logged_df = self.table.read(f"{load_prefix}.*").select("request")
        for batch_df in _iter_request_batches(
            requests_df.join(logged_df, "request", "left_anti"), service.wave_size
        ):
            responses_df = service.answer(feed, batch_df, attempt).withColumn(
                "attempt", F.lit(attempt)
            )
            self.table.append(
                f"{load_prefix}.{uuid.uuid4().hex}", self._completed(responses_df)
            )
        return self.table.read(f"{load_prefix}.*")

    def fetch_if_live(
        self, service: Service, feed: str, requests_df: DataFrame, run_id: int = 0
    ) -> DataFrame:
        """Call `fetch` for a live service; otherwise return recorded responses without logging."""
        if service.is_live:
            return self.fetch(service, feed, requests_df, run_id)
        return service.answer(feed, requests_df)

    def _completed(self, responses_df: DataFrame) -> DataFrame:
        columns = self.table.layout.columns
        status = F.col("status")
        row_index = F.monotonically_increasing_id() % MAX_REQUEST_BATCH_SIZE
        id_offset = (
            F.spark_partition_id().cast("bigint") * MAX_REQUEST_BATCH_SIZE + row_index
        )
        outcome = F.when(status.isNull(), "no_answer").when(status == 200, "ok")
        derived_cols = {
            next(iter(columns)): id_offset + (self.table.shelves.next_number() << 40),
            # Evaluated per row, unlike current_timestamp(), which is fixed at query start.
            "fetched_at": F.expr("reflect('java.time.Instant', 'now')"),
            "outcome": outcome.otherwise("bad_status"),
            "body_chars": F.length("body"),
        }
        missing_cols = columns.keys() - responses_df.columns
        new_cols = {
            name: derived_cols.get(name, F.lit(None)).cast(columns[name])
            for name in missing_cols
        }
        return responses_df.withColumns(new_cols)


def _iter_request_batches(
    requests_df: DataFrame, batch_size: int
) -> Iterator[DataFrame]:
    pending_df = checkpoint(requests_df)
    request_count = pending_df.count()
    if request_count > batch_size:
        queue_df = write_table(
            with_row_index(pending_df, "turn"),
            new_scratch_path(pending_df.sparkSession, "queue"),
        )
        for offset in range(0, request_count, batch_size):
            yield queue_df.filter(
                F.col("turn").between(offset, offset + batch_size - 1)
            ).drop("turn")
    elif request_count:
        yield pending_df


def open_weather_response_log(spark: SparkSession, path: str) -> ResponseLog:
    """Open the log of weather feed responses, keyed by ``answer_id``."""
    return ResponseLog(AppendTable(spark, path, _WEATHER_RESPONSES))


def open_calendar_response_log(spark: SparkSession, path: str) -> ResponseLog:
    """Open the calendar page log, keyed by ``page_id``, which the calendar job reads directly."""
    return ResponseLog(AppendTable(spark, path, _CALENDAR_RESPONSES))
