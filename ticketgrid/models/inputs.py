"""Inputs shared by the tag and volume models: binned features and the holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_DAYS_OF_MONTH = (5, 10, 15, 20, 25, 30)


def is_held_out() -> Column:
    """Return whether a row's date is held out of training for evaluation."""
    return F.dayofmonth("date").isin(*HELD_OUT_DAYS_OF_MONTH)


def with_bands(df: DataFrame) -> DataFrame:
    """Add ``weekday`` and the log-scale bins ``rain_band`` and ``air_band`` (-1 if unknown)."""

    def log_bin(column: str, base: float) -> Column:
        return F.coalesce(F.floor(F.log(base, F.col(column) + 1)), F.lit(-1))

    return df.withColumns(
        {
            "weekday": F.weekday("date"),
            "rain_band": log_bin("avg_precipitation_7days", 2.0),
            "air_band": log_bin("pm2_5", 1.5),
        }
    )
