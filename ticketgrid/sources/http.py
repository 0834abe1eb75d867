"""HTTP fetching on executors with a cluster-wide rate limit."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, TimestampNTZType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str], tuple[int, str]]

_TIMEOUT_SECONDS = 60


def http_get(url: str) -> tuple[int, str]:
    """Send a GET request and return its status and body. HTTP error statuses do not raise."""
    try:
        response = urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, errors="replace")


@dataclass(frozen=True)
class Fetcher:
    """Sends a DataFrame of HTTP requests from parallel tasks.

    Attributes:
        requests_per_second: The maximum combined request rate across all tasks.
        lanes: The number of parallel tasks. Each uses every `lanes`-th wall-clock time slot, so
            rate limiting needs no coordination and a slow response blocks only one task.
        transport: Returns the status and body for a URL, or raises if there is no response.
    """

    requests_per_second: float = 2.0
    lanes: int = 8
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if self.requests_per_second <= 0 or self.lanes < 1:
            raise ValueError("a fetcher needs a positive rate and at least one lane")

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each row's ``url`` and add ``status``, ``body``, ``error`` and UTC ``fetched_at``.

        Every action on the result resends the requests, so write it to a table before use.
        """
        schema = StructType(list(requests_df.schema))
        schema.add("status", "integer").add("body", "string").add("error", "string")
        schema.add("fetched_at", TimestampNTZType())
        return requests_df.repartition(self.lanes, "url").mapInArrow(
            self._fetch_lane, schema
        )

    def _fetch_lane(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        interval_seconds = self.lanes / self.requests_per_second
        offset_seconds = TaskContext.get().partitionId() / self.requests_per_second
        for batch in batches:
            for row_index, url in enumerate(batch["url"].to_pylist()):
                time.sleep((offset_seconds - time.time()) % interval_seconds)
                status, body, error = self._send(url)
                fetched_at = datetime.now(UTC).replace(tzinfo=None)
                # Response bodies are large, so yield each row instead of buffering the batch.
                yield (
                    batch.slice(row_index, 1)
                    .append_column("status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                    .append_column("error", pa.array([error], pa.string()))
                    .append_column(
                        "fetched_at", pa.array([fetched_at], pa.timestamp("us"))
                    )
                )

    def _send(self, url: str) -> tuple[int | None, str | None, str | None]:
        try:
            return *self.transport(url), None
        except (OSError, HTTPException, ValueError, LookupError) as error:
            return None, None, f"{type(error).__name__}: {error}"
