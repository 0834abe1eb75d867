"""Impute missing PM2.5 values from neighbouring cells on the same date.

Values propagate one cell per step, so a cell depends only on cells within `steps` of it. The grid
is partitioned into tiles that overlap by that margin, and each tile runs all steps locally. This
takes one shuffle instead of one per step, and limits each group to a tile's cells times its days.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.functions.grid import grid_step, tile_number
from ticketgrid.operators.context import aggregate_cell_days
from ticketgrid.schemas import CELL_DATE_KEY

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS_PER_GROUP = 128
_PATCH_BATCH_SIZE = 2_048
_FILLED_SCHEMA = (
    "rounded_lat double, rounded_lon double, date date, pm2_5 double, fill_round int"
)


def fill_from_neighbours(
    tickets: DataFrame, air_log: DataFrame, steps: int = 5, tile: int = 64
) -> DataFrame:
    """Return an imputed PM2.5 value for each cell-day that has tickets but no measurement.

    At each step, every cell with a missing value, with or without tickets, takes the mean of the
    non-null values among its eight neighbours. ``fill_round`` is the 1-based step that filled the
    cell; it and ``pm2_5`` are null if no value is in range. `tile` does not affect the result.
    """
    is_measured = F.isnotnull("pm2_5")
    cell_days = aggregate_cell_days(tickets, air_log=air_log).filter(
        is_measured | (F.col("n_tickets") > 0)
    )
    points = cell_days.select(
        *CELL_DATE_KEY,
        "pm2_5",
        F.unix_date("date").alias("day"),
        grid_step(F.col("rounded_lat")).alias("y"),
        grid_step(F.col("rounded_lon")).alias("x"),
    )

    def explode_tiles(axis: str) -> Column:
        margin = F.when(is_measured, steps).otherwise(0)
        first_tile, last_tile = (
            tile_number(F.col(axis) + offset, tile) for offset in (-margin, margin)
        )
        return F.explode(F.sequence(first_tile, last_tile))

    return (
        points.withColumn("tile_y", explode_tiles("y"))
        .withColumn("tile_x", explode_tiles("x"))
        .groupBy("tile_y", "tile_x", F.floor(F.col("day") / _DAYS_PER_GROUP))
        .applyInArrow(lambda group: _fill_tile(group, steps), _FILLED_SCHEMA)
    )


def _fill_tile(points: pa.Table, steps: int) -> pa.Table:
    """Build a tile's daily grids and impute each missing point from its surrounding patch."""
    missing_indices = np.flatnonzero(points["pm2_5"].is_null().to_numpy())
    coords = np.array([points[axis].to_numpy() for axis in ("day", "y", "x")])
    day, y, x = coords - coords.min(axis=1, keepdims=True)
    grids = np.full(
        (day.max() + 1, y.max() + 2 * steps + 1, x.max() + 2 * steps + 1), np.nan
    )
    grids[day, y + steps, x + steps] = points["pm2_5"].to_numpy()
    patches = np.lib.stride_tricks.sliding_window_view(
        grids, [2 * steps + 1] * 2, axis=(1, 2)
    )
    batches = np.array_split(
        missing_indices, len(missing_indices) // _PATCH_BATCH_SIZE + 1
    )
    results = [
        _propagate_to_centre(patches[day[batch], y[batch], x[batch]])
        for batch in batches
    ]
    values, fill_rounds = map(np.concatenate, zip(*results))
    return (
        points.take(missing_indices)
        .select(CELL_DATE_KEY)
        .append_column("pm2_5", pa.array(values, mask=np.isnan(values)))
        .append_column("fill_round", pa.array(fill_rounds, mask=np.isnan(values)))
    )


def _propagate_to_centre(patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the imputed value at the centre of each patch and the number of steps it took.

    Each step drops the patch's outer ring, until only the centre cell remains.
    """
    fill_rounds = np.zeros(len(patches), np.int32)
    for centre in range(patches.shape[1] // 2, 0, -1):
        has_value = ~np.isnan(patches)
        interior = patches[:, 1:-1, 1:-1]
        fill_rounds += ~has_value[:, centre, centre]
        with np.errstate(invalid="ignore"):
            means = _sum_3x3_windows(
                np.where(has_value, patches, 0)
            ) / _sum_3x3_windows(has_value.view(np.int8))
        patches = np.where(np.isnan(interior), means, interior)
    return patches.ravel(), fill_rounds


def _sum_3x3_windows(patches: np.ndarray) -> np.ndarray:
    """Sum the 3x3 window around each interior cell of each patch."""
    vertical_sums = patches[:, :-2] + patches[:, 1:-1] + patches[:, 2:]
    return (
        vertical_sums[:, :, :-2] + vertical_sums[:, :, 1:-1] + vertical_sums[:, :, 2:]
    )
