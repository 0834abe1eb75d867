"""Feed response sources: live HTTP services or tables of recorded responses."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketgrid.operators.relational import BROADCAST_ROWS, union_all
from ticketgrid.runtime import checkpoint, has_enough_partitions
from ticketgrid.schemas import CELL_KEY
from ticketgrid.sources.http import Fetcher

CALENDAR_FEED = "calendar"

# Cap the request batch size so that a response's index within its batch fits into its ID.
MAX_REQUEST_BATCH_SIZE = 2**22

# Public endpoints for daily rainfall, hourly PM2.5 and holidays. {} is the request placeholder.
LIVE_URLS = {
    "rain": "https://power.larc.nasa.gov/api/temporal/daily/point?{}",
    "pm25": "https://air-quality-api.open-meteo.com/v1/air-quality?{}&timezone=Asia%2FBangkok",
    CALENDAR_FEED: "https://www.officeholidays.com/countries/thailand/{}",
}


class Service(Protocol):
    """Interface for fetching a feed's responses to a DataFrame of requests.

    Attributes:
        is_live: Whether repeating a request has a cost or may return a different response.
        wave_size: Number of requests to send before persisting their responses.
    """

    is_live: bool
    wave_size: int

    def answer(self, feed: str, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Add ``response_id``, ``status`` and ``body`` to each request (null if no response).

        Each request has a cell key (``place`` and ``year`` for the calendar feed) and the
        ``request`` text to send. No rows are dropped or duplicated.
        """


@dataclass(frozen=True)
class RecordedService:
    """Feed service backed by tables of recorded responses, one table per feed.

    Each request gets its latest response. With `replay`, the k-th attempt gets the k-th response
    instead, which replays the recorded failures and recoveries in order.

    Up to `broadcast_limit` requests are broadcast to avoid shuffling the response bodies. A shuffle
    join is used above that limit, or when the response table is too small to use all cores.
    """

    responses: Mapping[str, DataFrame]
    replay: bool = False
    broadcast_limit: int = BROADCAST_ROWS
    wave_size: int = MAX_REQUEST_BATCH_SIZE
    is_live: ClassVar[bool] = False

    def answer(self, feed: str, requests: DataFrame, attempt: int = 1) -> DataFrame:
        request_keys = ["place", "year"] if feed == CALENDAR_FEED else CELL_KEY
        renames = {"lat": CELL_KEY[0], "lon": CELL_KEY[1], "page_id": "response_id"}
        recorded = self.responses[feed].withColumnsRenamed(renames)
        # Select responses by ID alone to avoid sorting or grouping the bodies by cell.
        selected = requests.join(
            self._choose(recorded, request_keys, attempt), request_keys, "left"
        )
        join_keys = [*request_keys, "response_id"]
        bodies = recorded.select(*join_keys, "status", "body")
        if has_enough_partitions(bodies):
            selected = checkpoint(selected)
            if selected.count() <= self.broadcast_limit:
                matched = bodies.join(F.broadcast(selected), join_keys)
                return union_all([matched, selected.filter(F.isnull("response_id"))])
        # Bodies compress about 20x, so without the hint the planner would broadcast them.
        return selected.hint("shuffle_hash").join(bodies, join_keys, "left")

    def _choose(
        self, recorded: DataFrame, request_keys: list[str], attempt: int
    ) -> DataFrame:
        ids = recorded.select(*request_keys, "response_id")
        if not self.replay:
            return ids.groupBy(*request_keys).agg(
                F.max("response_id").alias("response_id")
            )
        # Spark applies the row_number limit before the shuffle, which limits skew from hot cells.
        row_number = F.row_number().over(
            Window.partitionBy(*request_keys).orderBy("response_id")
        )
        return (
            ids.withColumn("turn", row_number)
            .filter(F.col("turn") == attempt)
            .drop("turn")
        )


@dataclass(frozen=True)
class LiveService:
    """Feed service that fetches responses over HTTP on demand. ``response_id`` is always null.

    Request batches are sized to take `wave_seconds`, which bounds the work lost to an interruption.
    """

    fetcher: Fetcher = field(default_factory=Fetcher)
    urls: Mapping[str, str] = field(default_factory=LIVE_URLS.copy)
    wave_seconds: float = 30.0
    is_live: ClassVar[bool] = True

    @property
    def wave_size(self) -> int:
        return min(
            math.ceil(self.wave_seconds * self.fetcher.requests_per_second),
            MAX_REQUEST_BATCH_SIZE,
        )

    def url(self, feed: str) -> Column:
        """Build the URL for each row's ``request``."""
        prefix, _, suffix = self.urls[feed].partition("{}")
        return F.concat(F.lit(prefix), "request", F.lit(suffix))

    def answer(self, feed: str, requests: DataFrame, attempt: int = 1) -> DataFrame:
        fetched = self.fetcher.fetch(requests.withColumn("url", self.url(feed)))
        return fetched.withColumn("response_id", F.lit(None).cast("bigint"))
