"""Spatial grid of 0.01-degree cells (about 1.1 km) used to join tickets with weather data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketgrid.functions.numbers import round_half_away

STEPS_PER_DEGREE = 100

# From this magnitude up, consecutive doubles are over a degree apart, so no cells are adjacent.
_MAX_GRID_COORDINATE = 1e16


def cell_columns(lat: str, lon: str) -> dict[str, Column]:
    """Return a point's two grid cell columns, for use with ``withColumns``.

    Cells are compared by floating-point equality, which is safe only because all are computed here.
    """
    return {"rounded_lat": round_half_away(lat), "rounded_lon": round_half_away(lon)}


def grid_step(coordinate: Column) -> Column:
    """Convert a cell coordinate to an integer grid index; adjacent cells differ by one.

    Coordinates that are infinite, NaN or too large to have neighbours hash to isolated indices.
    """
    double_index = F.rint(coordinate * STEPS_PER_DEGREE)
    decimal_index = coordinate.cast("decimal(20, 2)") * STEPS_PER_DEGREE
    return (
        F.when(F.abs(coordinate) < 1e12, double_index.cast("bigint"))
        .when(F.abs(coordinate) < _MAX_GRID_COORDINATE, decimal_index.cast("bigint"))
        .otherwise(2**61 + F.shiftrightunsigned(F.xxhash64(coordinate), 4))
    )


def tile_number(grid_index: Column, tile_size: int) -> Column:
    """Return a grid index's tile, using integer division to keep large indices exact."""
    return F.call_function(
        "div", grid_index - F.pmod(grid_index, F.lit(tile_size)), F.lit(tile_size)
    )


def format_coordinate(coordinate: Column) -> Column:
    """Format a cell coordinate in its shortest form with at least one decimal: 13.7, 100.0."""
    fixed_point = F.regexp_replace(F.format_string("%.2f", coordinate), "0$", "")
    return F.when(F.abs(coordinate) < 1e7, coordinate.cast("string")).when(
        coordinate.isNotNull(), fixed_point
    )
