"""Generic DataFrame operators for efficient, skew-resistant query plans."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketgrid.runtime import checkpoint

# Maximum row count for broadcasting a narrow table, such as cells (tens of MB).
BROADCAST_ROWS = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_optimization_barrier(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column and prevent later filters and projections from recomputing it.

    The optimizer inlines a regular column's expression into every filter that references it, but
    never inlines the output of a generator such as ``explode``.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key. Tied rows must be identical.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    grouped = rows.groupBy(*keys)
    if len(order_by) == 1:
        # Separate numeric columns allow a hash aggregate, whereas a struct would force a sort.
        latest = grouped.agg(
            *[F.max_by(column, order_by[0]).alias(column) for column in value_columns]
        )
    else:
        latest_row = F.max(
            F.struct(
                *order_by,
                *[column for column in value_columns if column not in order_by],
            )
        )
        latest = grouped.agg(latest_row.alias("_row")).select(*keys, "_row.*")
    return latest.select(*rows.columns)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, and a lookup already partitioned by the join keys would skip its shuffle.
    Packing the keys into a struct forces it, at a cost of one row per key. The join is null-safe.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return facts.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")


def plan_fan_out(
    rows: DataFrame, keys: Sequence[str], id_column: str, slice_size: int = 64
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins each of `rows` to all series rows with the same key.

    `rows` is counted eagerly, so it should be stored or cached.

    The join has small inputs but a very large output, which AQE cannot detect. Hot keys are
    therefore salted into buckets of about `slice_size` rows, and their series are replicated once
    per bucket. A key is capped at a few buckets per shuffle partition; beyond that, buckets grow.
    The series is shuffled once, or not at all if `rows` is small and no key needs salting.
    """
    keys, key_counts = list(keys), rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    total_rows, max_rows_per_key = (
        key_counts.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
    )
    # Scale the bucket size with the row count so the hot keys stay few enough to broadcast.
    slice_size = max(slice_size, total_rows // BROADCAST_ROWS + 1)
    if max_rows_per_key <= slice_size:
        left = F.broadcast(rows) if total_rows <= BROADCAST_ROWS else rows
        return lambda series: left.join(series, keys)

    max_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_key = F.least(
        F.ceil(F.col("_rows") / slice_size), F.lit(max_buckets)
    ).alias("_slices")
    hot_keys = F.broadcast(
        checkpoint(
            key_counts.filter(F.col("_rows") > slice_size).select(
                *keys, buckets_per_key
            )
        )
    )
    n_buckets = F.coalesce("_slices", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_slices")

    def join_salted(series: DataFrame) -> DataFrame:
        salted_rows = with_salt(rows, F.pmod(F.xxhash64(id_column), n_buckets))
        replicated_series = with_salt(
            series, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        # Size estimates ignore the replication, so force a sort-merge join to prevent a broadcast.
        return salted_rows.join(replicated_series.hint("merge"), [*keys, "_salt"]).drop(
            "_salt"
        )

    return join_salted


def fan_out_join(
    rows: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    id_column: str,
    slice_size: int = 64,
) -> DataFrame:
    """Plan a join with `plan_fan_out` and apply it to `series`."""
    return plan_fan_out(rows, keys, id_column, slice_size)(series)


def with_row_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a consecutive zero-based index in the current row order, keeping the data distributed.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions.
    """
    with_ids = checkpoint(
        rows.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # One row per partition: small enough for an unpartitioned window and for a broadcast.
    partition_stats = with_ids.groupBy("_part").agg(
        F.count("*").alias("size"), F.max("_id").alias("last")
    )
    running_total = F.sum("size").over(Window.orderBy("_part"))
    offsets = partition_stats.select(
        "_part", (running_total - 1 - F.col("last")).alias("_shift")
    )
    with_offsets = with_ids.join(F.broadcast(offsets), "_part")
    return with_offsets.select(
        *rows.columns, (F.col("_id") + F.col("_shift")).alias(name)
    )
