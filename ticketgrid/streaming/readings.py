"""Streaming jobs over the reading logs. Late-arriving readings are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import DEFAULT_ENRICHMENT
from ticketgrid.functions.numbers import exact_mean
from ticketgrid.operators.context import get_air_readings, get_rain_readings
from ticketgrid.operators.feeds import AIR
from ticketgrid.operators.logs import build_upserts
from ticketgrid.operators.relational import union_all
from ticketgrid.schemas import CELL_COLUMNS, CELL_DATE_KEY, READING_CACHE, DatasetSchema
from ticketgrid.sources.loads import KeyedTable
from ticketgrid.streaming.runner import RunningJob, start_foreach_batch

_LATEST_READINGS = DatasetSchema(
    "store", {**READING_CACHE.columns, "append_seq": "bigint"}
)
_TRAILING_RAIN_MEANS = DatasetSchema(
    "means",
    {
        **CELL_COLUMNS,
        "date": "date",
        "avg_precipitation_7days": "double",
        "n_readings": "bigint",
    },
)
_CONTEXT = DatasetSchema(
    "context",
    {
        **CELL_COLUMNS,
        "date": "date",
        "n_rain_readings": "bigint",
        "avg_precipitation_7days": "double",
        "has_air": "boolean",
        "pm2_5": "double",
    },
)


def open_latest_air_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the output table of `start_latest_air`."""
    return KeyedTable(
        spark, f"{folder}/store", _LATEST_READINGS, ["key"], ["append_seq"]
    )


def start_latest_air(
    air_log: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Upsert the latest PM2.5 value per key, by ``append_seq``, into ``FOLDER/store``.

    The stored ``append_seq`` resolves conflicts between writes, so the stream itself is stateless.
    """
    table = open_latest_air_table(air_log.sparkSession, folder)

    def write_batch(load_name: str, batch_df: DataFrame) -> bool:
        return table.upsert(load_name, build_upserts(AIR, batch_df))

    return RunningJob(
        start_foreach_batch(get_air_readings(air_log), write_batch, folder, every),
        table.read,
    )


def open_trailing_rain_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the output table of `start_trailing_rain`."""
    return KeyedTable(spark, f"{folder}/means", _TRAILING_RAIN_MEANS, CELL_DATE_KEY)


def start_trailing_rain(
    rain_log: DataFrame,
    folder: str,
    lookback_days: int = DEFAULT_ENRICHMENT.lookback_days,
    every: str | None = None,
) -> RunningJob:
    """Maintain the trailing mean rainfall per cell and date in ``FOLDER/means``.

    Each reading updates the running sums of the dates whose lookback window includes it, and only
    those rows are upserted.
    """
    table = open_trailing_rain_table(rain_log.sparkSession, folder)
    value_col = "precipitation_mm"
    means = (
        _explode_lookback_dates(get_rain_readings(rain_log), lookback_days)
        .groupBy(*CELL_DATE_KEY)
        .agg(
            exact_mean(value_col).alias("avg_precipitation_7days"),
            F.count(value_col).alias("n_readings"),
        )
    )
    return RunningJob(
        start_foreach_batch(means, table.upsert, folder, every), table.read
    )


def start_context_aggregation(
    rain_log: DataFrame,
    air_log: DataFrame,
    folder: str,
    lookback_days: int = DEFAULT_ENRICHMENT.lookback_days,
    every: str | None = None,
) -> RunningJob:
    """Maintain the trailing rainfall and latest PM2.5 per cell and date in ``FOLDER/context``.

    Both logs must include the cell key columns. They feed a single aggregation, so either stream
    may run ahead of the other.
    """
    table = KeyedTable(
        rain_log.sparkSession, f"{folder}/context", _CONTEXT, CELL_DATE_KEY
    )
    rain = _explode_lookback_dates(
        rain_log.select(*CELL_DATE_KEY, "precipitation_mm"), lookback_days
    )
    grouped = union_all(
        [rain, air_log.select(*CELL_DATE_KEY, "append_seq", "pm2_5")]
    ).groupBy(*CELL_DATE_KEY)
    context = grouped.agg(
        F.count("precipitation_mm").alias("n_rain_readings"),
        exact_mean("precipitation_mm").alias("avg_precipitation_7days"),
        (F.count("append_seq") > 0).alias("has_air"),
        F.max_by("pm2_5", "append_seq").alias("pm2_5"),
    )
    return RunningJob(
        start_foreach_batch(context, table.upsert, folder, every), table.read
    )


def _explode_lookback_dates(rain: DataFrame, lookback_days: int) -> DataFrame:
    """Explode each non-null reading into one row per date whose lookback window includes it."""
    affected_dates = F.explode(F.sequence("date", F.date_add("date", lookback_days)))
    return rain.filter(F.isnotnull("precipitation_mm")).withColumn(
        "date", affected_dates
    )
