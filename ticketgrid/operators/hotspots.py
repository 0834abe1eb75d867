"""Find contiguous hotspot regions as connected components of the grid.

Adjacent cells are merged within small tiles, then the resulting components are merged within
progressively larger tiles. A task processes only the edges that cross its tile's internal
boundaries, so tile size bounds its work regardless of region size. Three levels cover the globe,
regardless of component diameter.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.functions.grid import grid_step
from ticketgrid.operators.cells import count_tickets_by_cell
from ticketgrid.operators.relational import lookup_join
from ticketgrid.runtime import checkpoint
from ticketgrid.schemas import CELL_KEY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Generate each edge once, from its lower-ordered cell: east, north-west, north or north-east.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]

_EDGE_COLUMNS = ["a_y", "a_x", "b_y", "b_x"]
_TILE_GROWTH_FACTOR = 16


def find_regions(
    tickets: DataFrame, min_tickets: int = 30, tile: int = 256
) -> DataFrame:
    """Return each cell with at least `min_tickets`, plus its region's minimum cell and totals.

    Cells are adjacent if they are at most one grid step apart on both axes. `tile` is the initial
    tile size in grid steps and does not affect the result.
    """
    hotspot_cells = count_tickets_by_cell(tickets).where(
        F.col("n_tickets") >= min_tickets
    )
    cells = checkpoint(
        hotspot_cells.withColumn(
            "piece", _place(*[grid_step(F.col(axis)) for axis in CELL_KEY])
        )
    )
    edges = _build_adjacency_edges(cells)
    while True:
        same_tile = _tile_key("a", tile) == _tile_key("b", tile)
        tile_edges = edges.where(same_tile).select(
            _tile_key("a", tile).alias("tile"), "a", "b"
        )
        flat_edges = tile_edges.select("tile.*", "a.*", "b.*").toDF(
            "tile_y", "tile_x", *_EDGE_COLUMNS
        )
        roots = flat_edges.groupBy("tile_y", "tile_x").applyInPandas(
            _merge, flat_edges[_EDGE_COLUMNS].schema
        )
        label_map = checkpoint(
            roots.select(_place(*_EDGE_COLUMNS[:2]), _place(*_EDGE_COLUMNS[2:])).toDF(
                "old", "new"
            )
        )
        cells = _relabel(cells, "piece", label_map)
        cross_tile_edges = edges.where(~same_tile)
        if cross_tile_edges.isEmpty():
            return _with_region_totals(cells)
        edges = checkpoint(
            _relabel(
                _relabel(cross_tile_edges, "a", label_map), "b", label_map
            ).distinct()
        )
        tile *= _TILE_GROWTH_FACTOR


def _place(y: Column | str, x: Column | str) -> Column:
    """Build a cell or tile's (y, x) grid index. A component is labelled by its minimum cell."""
    return F.named_struct(F.lit("y"), y, F.lit("x"), x)


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    vertices = cells.select(F.col("piece").alias("a"))
    neighbours = F.array(
        *[
            _place(F.col("a.y") + dy, F.col("a.x") + dx)
            for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
        ]
    )
    return vertices.withColumn("b", F.explode(neighbours)).join(vertices.toDF("b"), "b")


def _tile_key(cell_column: str, tile_size: int) -> Column:
    # Truncating towards zero lets the central tile span the equator and the prime meridian.
    return _place(
        F.expr(f"{cell_column}.y div {tile_size}"),
        F.expr(f"{cell_column}.x div {tile_size}"),
    )


def _merge(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each component label in a tile's edges to the minimum label connected to it."""
    labels, endpoints = np.unique(
        edges[_EDGE_COLUMNS].to_numpy().reshape(-1, 2), axis=0, return_inverse=True
    )
    src, dst = endpoints.reshape(-1, 2).T
    root = np.arange(len(labels))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame(np.hstack([labels, labels[root]]), columns=_EDGE_COLUMNS)


def _relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = lookup_join(df, label_map.toDF(column, "new"), [column], "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def _with_region_totals(cells: DataFrame) -> DataFrame:
    coordinates = F.struct(
        F.col(CELL_KEY[0]).alias("region_lat"), F.col(CELL_KEY[1]).alias("region_lon")
    )
    totals = cells.groupBy("piece").agg(
        F.min(coordinates).alias("least"),
        F.count("*").alias("region_cells"),
        F.sum("n_tickets").alias("region_tickets"),
    )
    joined = lookup_join(cells, totals, ["piece"], "inner")
    return joined.select(
        *CELL_KEY, "n_tickets", "least.*", "region_cells", "region_tickets"
    )
