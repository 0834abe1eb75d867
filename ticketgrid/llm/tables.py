"""Helpers for materializing intermediate tables, conditional broadcasting and bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.operators.relational import BROADCAST_ROWS
from ticketgrid.runtime import new_scratch_path
from ticketgrid.sources.tables import write_table


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows as a new table in shared scratch storage to survive executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most `BROADCAST_ROWS`.

    Expects materialized, fixed-width rows. Larger inputs are returned unchanged for a shuffle join.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def bounded_sample(rows: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by hashing `key`."""
    n_rows = rows.count()
    if n_rows <= max_rows:
        return rows
    hash_bucket = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(n_rows))
    # Filter first to keep the final merge small, regardless of the number of partitions.
    return rows.filter(hash_bucket < max_rows).orderBy(hash_bucket, key).limit(max_rows)
