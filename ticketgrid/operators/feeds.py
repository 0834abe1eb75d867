"""Build requests for the two weather feeds and parse their JSON responses into readings.

A response with no readings gets a ``failure``, the first of these that applies:

``no_answer``   No response was received.
``bad_status``  The status isn't 200.
``bad_json``    The body isn't one complete JSON object.
``bad_shape``   The series is missing or isn't made of numbers and nulls.
``no_values``   The series contains no valid value.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.config import COLLECTION_PERIOD, Period
from ticketgrid.functions.dates import compact_date, date_of_local_time
from ticketgrid.functions.grid import format_coordinate
from ticketgrid.functions.json_text import is_object, parse_object
from ticketgrid.functions.numbers import exact_mean
from ticketgrid.operators.relational import (
    with_optimization_barrier,
    latest_per_key,
    union_all,
)
from ticketgrid.runtime import checkpoint
from ticketgrid.schemas import (
    AIR_LOG,
    AIR_RESPONSES,
    CELL_KEY,
    CELL_DATE_KEY,
    RAIN_LOG,
    RAIN_RESPONSES,
    DatasetSchema,
)

# Sentinel value that the rainfall service returns for a day without data.
NO_RAIN_DATA = -999.0

# Target response body bytes per task. The resulting daily rows take about as much memory.
BODY_BYTES_PER_TASK = 32 * 2**20

# Spark streams shuffle output to disk up to this many partitions, and buffers it beyond that. So
# the input per task may grow by the given factor before the task count exceeds this limit.
_UNBUFFERED_TASKS, _SHARE_GROWTH = 200, 8


class Feed(ABC):
    """Base class for a weather feed that is collected per cell."""

    name: str
    measure: str
    log: DatasetSchema
    responses: DatasetSchema
    _document_field: str

    def requests(
        self, cells: DataFrame, period: Period = COLLECTION_PERIOD
    ) -> DataFrame:
        """Add ``feed`` and ``request``, the query string for each cell over the period."""
        lat, lon = (format_coordinate(F.col(column)) for column in CELL_KEY)
        request = F.format_string(self._query("%1$s", "%2$s", period), lat, lon)
        return cells.withColumns({"feed": F.lit(self.name), "request": request})

    def parse(self, answers: DataFrame) -> DataFrame:
        """Add ``failure`` and ``series``, exactly one of which is null. A body is parsed once."""
        status, series = F.col("status"), F.col("series")
        document = F.when(
            status == 200, parse_object(F.col("body"), self._document_field)
        )
        failure = (
            F.when(status.isNull(), "no_answer")
            .when(status != 200, "bad_status")
            .when(F.isnull("document") & ~is_object(F.col("body")), "bad_json")
            .when(series.isNull(), "bad_shape")
            .when(
                ~F.exists(series, lambda entry: self._is_reading(entry["value"])),
                "no_values",
            )
        )
        return (
            with_optimization_barrier(answers, "document", document)
            .withColumn("series", self._series(F.col("document")))
            .withColumn("failure", failure)
            .withColumn("series", F.when(F.isnull("failure"), series))
            .drop("document")
        )

    def daily(self, answers: DataFrame, period: Period | None = None) -> DataFrame:
        """Return daily rows of cell, ``status``, ``failure``, ``date`` and ``value``.

        Expects one response per cell. A null date marks a row that is not a reading, or is outside
        `period` if one is given. Such rows keep cells without readings in the result.
        """
        daily_readings = self._days(answers)
        if period is not None:
            date = F.col("date")
            daily_readings = daily_readings.withColumn(
                "date", F.when(date.between(period.first, period.last), date)
            )
        return daily_readings.select(*CELL_KEY, "status", "failure", "date", "value")

    @abstractmethod
    def log_columns(self) -> dict[str, Column]:
        """Map a reading's ``value`` and its message's coordinates to feed-specific log columns."""

    @abstractmethod
    def _query(self, lat: str, lon: str, period: Period) -> str:
        """Build the query string for a point and period."""

    @abstractmethod
    def _series(self, document: Column) -> Column:
        """Extract the series as structs of ``key`` and ``value``, or null if it is missing."""

    @abstractmethod
    def _days(self, answers: DataFrame) -> DataFrame:
        """Return one row per response and ``date``, with that day's ``value``."""

    def _is_reading(self, value: Column) -> Column:
        return value.isNotNull()


class RainFeed(Feed):
    """Daily rainfall in millimetres, returned as an object mapping ``yyyyMMdd`` to a number."""

    name = "rain"
    measure = "precipitation_mm"
    log = RAIN_LOG
    responses = RAIN_RESPONSES
    _document_field = (
        "properties: struct<parameter: struct<PRECTOTCORR: map<string, double>>>"
    )

    def entries(self, answers: DataFrame) -> DataFrame:
        """Return one row per series entry, with ``value`` and, for valid readings, ``date``."""
        entries = self.parse(answers).select("*", F.inline_outer("series"))
        date = F.when(self._is_reading(F.col("value")), compact_date(F.col("key")))
        return with_optimization_barrier(entries, "date", date).drop(
            "body", "series", "key"
        )

    def log_columns(self) -> dict[str, Column]:
        # Readers of the rain log expect its axes to be swapped.
        return {"lat": F.col("lon"), "long": F.col("lat"), self.measure: F.col("value")}

    def _query(self, lat: str, lon: str, period: Period) -> str:
        return (
            f"parameters=PRECTOTCORR&community=RE&longitude={lon}&latitude={lat}"
            f"&start={period.first:%Y%m%d}&end={period.last:%Y%m%d}&format=JSON"
        )

    def _series(self, document: Column) -> Column:
        rain_by_date = document["properties"]["parameter"]["PRECTOTCORR"]
        keys = F.map_keys(rain_by_date)
        entries = F.map_entries(rain_by_date)

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            )

        # Spark keeps every entry for a duplicate key, whereas JSON parsers keep only the last.
        has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(
            has_duplicate_keys, F.filter(entries, is_last_occurrence)
        ).otherwise(entries)

    def _days(self, answers: DataFrame) -> DataFrame:
        return self.entries(answers)

    def _is_reading(self, value: Column) -> Column:
        return value.isNotNull() & (value != NO_RAIN_DATA)


class AirFeed(Feed):
    """Hourly PM2.5 in µg/m³, returned as parallel arrays of local times and values."""

    name = "pm25"
    measure = "pm2_5"
    log = AIR_LOG
    responses = AIR_RESPONSES
    _document_field = "hourly: struct<time: array<string>, pm2_5: array<double>>"

    def entries(self, answers: DataFrame) -> DataFrame:
        """Explode responses by ``position``, with ``value``, ``time`` and, if valid, ``date``."""
        pairs = F.posexplode_outer("series").alias("position", "pair")
        fields = {"time": F.col("pair.key"), "value": F.col("pair.value")}
        entries = self.parse(answers).select("*", pairs).withColumns(fields)
        dated = with_optimization_barrier(
            entries, "date", date_of_local_time(F.col("time"))
        )
        return dated.drop("body", "series", "pair")

    def log_columns(self) -> dict[str, Column]:
        return {self.measure: F.col("value")}

    def _query(self, lat: str, lon: str, period: Period) -> str:
        return (
            f"latitude={lat}&longitude={lon}&hourly=pm2_5"
            f"&start_date={period.first}&end_date={period.last}"
        )

    def _series(self, document: Column) -> Column:
        times = document["hourly"]["time"]
        values = document["hourly"]["pm2_5"]
        pairs = F.arrays_zip(times.alias("key"), values.alias("value"))
        return F.when(F.size(times) == F.size(values), pairs)

    def _days(self, answers: DataFrame) -> DataFrame:
        # A response's hourly values are all in one task, so they are aggregated before the shuffle.
        # Responses that are already partitioned by cell and id need no shuffle at all.
        response_key = [
            column for column in (*CELL_KEY, "response_id") if column in answers.columns
        ]
        grouped = self.entries(answers).groupBy(
            *response_key, "status", "failure", "date"
        )
        return grouped.agg(exact_mean("value").alias("value"))


RAIN = RainFeed()
AIR = AirFeed()
FEEDS = (RAIN, AIR)


def build_request_plan(
    cells: DataFrame, period: Period = COLLECTION_PERIOD
) -> DataFrame:
    """Return one row per cell and feed, with the ``request`` to send."""
    return union_all(feed.requests(cells, period) for feed in FEEDS)


def summarize_cell_outcomes(daily_readings: DataFrame) -> DataFrame:
    """Count the readings in `Feed.daily` output per cell, ``status`` and ``failure``."""
    return daily_readings.groupBy(*CELL_KEY, "status", "failure").agg(
        F.count("date").alias("n_rows")
    )


def failed_answers(feed: Feed, responses: DataFrame) -> DataFrame:
    """Return the recorded responses that yield no readings, with their body and ``reason``."""
    failed = feed.parse(responses).filter(F.isnotnull("failure"))
    labelled = failed.withColumns(
        {"feed": F.lit(feed.name), "reason": F.col("failure")}
    )
    return labelled.select(
        "feed", "response_id", "lat", "lon", "reason", "status", "body"
    )


def extract_rain_readings(responses: DataFrame) -> DataFrame:
    """Extract all valid rainfall readings from the successful responses."""
    entries = RAIN.entries(_rename_to_cell_columns(responses)).filter(
        F.isnotnull("date")
    )
    return entries.select(
        *CELL_DATE_KEY, F.col("value").alias(RAIN.measure), "response_id"
    )


def build_rain_series(responses: DataFrame) -> DataFrame:
    """Return the latest valid rainfall per cell and date. Later failures never overwrite it."""
    return latest_per_key(
        extract_rain_readings(responses), CELL_DATE_KEY, ["response_id"]
    )


def hourly_air(responses: DataFrame) -> DataFrame:
    """Extract hourly PM2.5 rows with a valid time, keeping null values and duplicates."""
    entries = AIR.entries(_rename_to_cell_columns(responses)).filter(
        F.isnotnull("date")
    )
    local_time = F.col("time").try_cast("timestamp_ntz").alias("local_time")
    value = F.col("value").alias("pm2_5")
    return entries.select("response_id", "position", *CELL_DATE_KEY, local_time, value)


def build_daily_air_series(responses: DataFrame) -> DataFrame:
    """Compute the daily mean and count (``n_hours``) of each hour's latest non-null PM2.5 value.

    A task holds the daily rows of all its responses, and bodies compress too well for file splits
    to bound that memory. Responses are therefore repartitioned by cell, with the partition count
    based on body size, and need no further shuffle. A cell too large for one task is also
    partitioned by response id, and its daily rows are merged afterwards.
    """
    cell_responses = _rename_to_cell_columns(responses)
    newness = _recency_key(responses)
    cell = F.struct(*CELL_KEY)
    cell_sizes = cell_responses.groupBy(*CELL_KEY).agg(
        F.sum(F.octet_length("body")).alias("size")
    )
    total_bytes, max_cell_bytes = (
        cell_sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    target_partitions = total_bytes // BODY_BYTES_PER_TASK + 1
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism,
        min(target_partitions, _UNBUFFERED_TASKS),
        target_partitions // _SHARE_GROWTH,
    )
    if max_cell_bytes <= BODY_BYTES_PER_TASK:
        return _aggregate_daily_air(
            cell_responses.repartition(n_partitions, *CELL_KEY), newness
        )

    skewed_cells = checkpoint(
        cell_sizes.filter(F.col("size") > BODY_BYTES_PER_TASK).select(
            cell.alias("_cell")
        )
    )
    regular, skewed = (
        cell_responses.join(F.broadcast(skewed_cells), cell == F.col("_cell"), how)
        for how in ("anti", "semi")
    )
    repartitioned = regular.repartition(n_partitions, *CELL_KEY), skewed.repartition(
        n_partitions, *CELL_KEY, "response_id"
    )
    return union_all(_aggregate_daily_air(df, newness) for df in repartitioned)


def _aggregate_daily_air(responses: DataFrame, newness: Column) -> DataFrame:
    """Aggregate daily PM2.5, pivoting the hours so that a task holds a row per day, not hour."""
    hourly_readings = hourly_air(responses).withColumns(
        {
            "hour": F.hour("local_time"),
            "minute": F.minute("local_time"),
            "newness": F.when(F.isnotnull("pm2_5"), newness),
        }
    )
    latest_per_hour_sql = ", ".join(
        f"max_by(pm2_5, if(hour = {hour}, newness, NULL))" for hour in range(24)
    )
    return (
        hourly_readings.groupBy(*CELL_DATE_KEY, "minute")
        .agg(F.expr(f"array({latest_per_hour_sql})").alias("newest"))
        .select(*CELL_DATE_KEY, F.explode("newest").alias("pm2_5"))
        .groupBy(*CELL_DATE_KEY)
        .agg(
            exact_mean("pm2_5").alias("pm2_5"),
            F.count("pm2_5").cast("int").alias("n_hours"),
        )
    )


def _recency_key(responses: DataFrame) -> Column:
    """Build a key that orders readings by response id, then position.

    If the id range allows, both are packed into one integer to avoid a sort.
    """
    min_id, max_id = responses.agg(F.min("response_id"), F.max("response_id")).first()
    if min_id is None or max_id - min_id >= 2**32:
        return F.struct("response_id", "position")
    return F.shiftleft(F.col("response_id") - min_id, 31) + F.col("position")


def _rename_to_cell_columns(responses: DataFrame) -> DataFrame:
    return responses.withColumnsRenamed({"lat": "rounded_lat", "lon": "rounded_lon"})
