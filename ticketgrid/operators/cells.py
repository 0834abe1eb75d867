"""Assign tickets to grid cells, and encode and decode cell messages for the weather consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketgrid.functions.grid import cell_columns
from ticketgrid.functions.json_text import parse_object
from ticketgrid.functions.numbers import is_finite
from ticketgrid.operators.relational import with_optimization_barrier
from ticketgrid.schemas import CELL_KEY


def with_cell(tickets: DataFrame) -> DataFrame:
    """Add the grid cell columns, each null if its source coordinate is null."""
    return tickets.withColumns(cell_columns("lat", "long"))


def get_located_tickets(tickets: DataFrame) -> DataFrame:
    """Filter to tickets that have both coordinates and add their grid cell."""
    return with_cell(tickets.filter(F.isnotnull("lat") & F.isnotnull("long")))


def count_tickets_by_cell(tickets: DataFrame) -> DataFrame:
    """Count the tickets in each grid cell as ``n_tickets``."""
    return (
        get_located_tickets(tickets)
        .groupBy(*CELL_KEY)
        .agg(F.count("*").alias("n_tickets"))
    )


def sample_cells(tickets: DataFrame, n: int = 2, seed: int = 0) -> DataFrame:
    """Uniformly sample exactly `n` distinct cells, or return all if there are fewer.

    Cells are ranked by a seeded hash, so the sample doesn't depend on row order or partitioning.
    """
    cells = count_tickets_by_cell(tickets).select(*CELL_KEY)
    return cells.orderBy(F.xxhash64(F.lit(seed), *CELL_KEY), *CELL_KEY).limit(n)


def encode_messages(cells: DataFrame) -> DataFrame:
    """One ``value`` per cell, like ``{"lat":13.75,"lon":100.5}``."""
    point = F.struct(
        F.col("rounded_lat").alias("lat"), F.col("rounded_lon").alias("lon")
    )
    return cells.select(F.to_json(point).alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message, adding an ``ok`` flag, its ``lat`` and ``lon``, and their grid cell.

    A message is valid if its ``value`` is a JSON object whose ``lat`` and ``lon`` are finite
    numbers. The coordinate and cell columns are null for invalid messages.
    """
    point = parse_object(F.col("value"), "lat: double", "lon: double")
    lat, lon = F.col("point.lat"), F.col("point.lon")
    is_valid = F.coalesce(is_finite(lat) & is_finite(lon), F.lit(False))
    return (
        with_optimization_barrier(messages, "point", point)
        .withColumns(
            {"ok": is_valid, "lat": F.when(is_valid, lat), "lon": F.when(is_valid, lon)}
        )
        .withColumns(cell_columns("lat", "lon"))
        .drop("point")
    )
