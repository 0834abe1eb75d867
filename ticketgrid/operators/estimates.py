"""Approximate aggregations using mergeable sketches: one scan, and only sketches are shuffled."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.functions.dates import format_month
from ticketgrid.operators.cells import get_located_tickets
from ticketgrid.operators.relational import with_optimization_barrier
from ticketgrid.schemas import CELL_KEY, CELL_DATE_KEY

# 2**14 registers give a standard error of 0.8%, and low cardinalities are nearly exact.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error of about 0.1%.
_KLL_SIZE = 4_000

# Per-task frequency sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_lookup_counts(tickets: DataFrame) -> DataFrame:
    """Count located tickets and estimate distinct cells and cell-days per province and year."""

    def approx_distinct(columns: list[str]) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS))

    return (
        get_located_tickets(tickets)
        .groupBy("province", "year")
        .agg(
            F.count("*").alias("n_tickets"),
            approx_distinct(CELL_KEY).alias("approx_cells"),
            approx_distinct(CELL_DATE_KEY).alias("approx_cell_days"),
        )
    )


def estimate_monthly_air_quantiles(hourly_readings: DataFrame) -> DataFrame:
    """Count hourly PM2.5 readings per month and estimate their median, p90 and p99."""
    sketch = F.kll_sketch_agg_double("pm2_5", _KLL_SIZE)
    monthly = (
        hourly_readings.filter(F.isnotnull("pm2_5"))
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("n_readings"), sketch.alias("sketch"))
    )
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in (50, 90, 99)
    ]
    return monthly.select(
        format_month(F.col("month")).alias("month"), "n_readings", *quantiles
    )


def find_hot_cells(points: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the cells with at least `min_share` of the located points, with approximate counts.

    The count error is under 5% of that share. The threshold is set at 75% of the share, so no
    cell that reaches the share is missed and none with under half of it is reported.
    """
    threshold = 0.75 * min_share
    k = F.lit(math.ceil(1 / threshold))
    max_items_tracked = F.lit(math.ceil(100 / min_share))
    points = with_optimization_barrier(points, "point", F.struct("lat", "long")).select(
        "point.*"
    )
    group_id = F.spark_partition_id() % _MERGE_GROUPS
    cells = get_located_tickets(points).select(
        F.concat_ws(",", *CELL_KEY).alias("cell"), group_id.alias("group")
    )
    partial_sketches = cells.groupBy("group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("cell"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("n"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_cells = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    coordinates = F.split("item", ",").cast("array<double>")
    # Group by a constant so that empty input yields no row instead of an empty sketch.
    return (
        partial_sketches.groupBy(F.lit(True).alias("any"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n"))
        .select("n", F.inline(top_cells))
        .filter(F.col("count") >= F.col("n") * threshold)
        .select(coordinates[0], coordinates[1], "count")
        .toDF(*CELL_KEY, "approx_tickets")
    )
