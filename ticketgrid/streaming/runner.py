"""Helpers for starting streaming jobs that write each micro-batch as a table load.

A micro-batch replayed after a restart has the same rows and load name, and tables skip load names
they have already written. This makes writes idempotent and gives exactly-once semantics.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketgrid.runtime import is_local, apply_conf_defaults

# Takes a load name and a micro-batch. Returns False if it skipped the batch as already written.
BatchWriter = Callable[[str, DataFrame], bool]

# No job drops late rows, so state is unbounded. RocksDB keeps it on disk and saves only changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only a metric, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``FOLDER/checkpoint``.

    The query stops after processing all available input, unless `every` sets a trigger interval
    (e.g. '1 minute').
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # Each partition has its own state stores, and the default 200 would overload one machine.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, _temporary_conf_defaults(spark, conf):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def start_foreach_batch(
    df: DataFrame, write_batch: BatchWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it survives restarts and is unique per query.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not write_batch(f"{query_id}.{batch_id}", batch_df):
            # State only advances when a batch is computed, so force evaluation of skipped batches.
            batch_df.write.format("noop").mode("append").save()

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(df.sparkSession, writer, folder, every)


def with_cached_batch(write_batch: BatchWriter) -> BatchWriter:
    """Wrap a batch writer to cache each batch, so it is computed once for all sinks."""

    def write_cached(load_name: str, batch_df: DataFrame) -> bool:
        try:
            return write_batch(load_name, batch_df.persist())
        finally:
            batch_df.unpersist()

    return write_cached


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles every duplicate, whereas an aggregation combines them
    before the shuffle. A row is new if it has been seen in only one batch.
    """
    timestamped = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*df.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    applied_keys = apply_conf_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
