"""Keys of the reading store: ``rain:13.7:100.0:20240105`` and ``pm25:13.7:100.0:2024-01-05``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketgrid.functions.dates import compact_date, iso_date
from ticketgrid.functions.grid import format_coordinate

_KEY_PATTERN = r"^(rain|pm25):(-?\d+\.\d+):(-?\d+\.\d+):([\d-]+)\z"


def build_reading_key(metric: str) -> Column:
    """Build the store key for a metric from the row's cell and date."""
    date_text = F.col("date").cast("string")
    return F.concat_ws(
        ":",
        F.lit(metric),
        format_coordinate(F.col("rounded_lat")),
        format_coordinate(F.col("rounded_lon")),
        F.replace(date_text, F.lit("-")) if metric == "rain" else date_text,
    )


def parse_reading_key(key: Column) -> Column:
    """Parse a key into a struct of ``metric``, cell and ``date``, returning null if malformed."""
    metric, lat, lon, date_text = (
        F.get(F.split(key, ":"), index) for index in range(4)
    )
    date = F.when(metric == "rain", compact_date(date_text)).otherwise(
        iso_date(date_text)
    )
    parsed_key = F.struct(
        metric.alias("metric"),
        lat.try_cast("double").alias("rounded_lat"),
        lon.try_cast("double").alias("rounded_lon"),
        date.alias("date"),
    )
    return F.when(key.rlike(_KEY_PATTERN) & date.isNotNull(), parsed_key)
