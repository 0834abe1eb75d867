"""Topics of unkeyed UTF-8 messages, backed by Kafka or by a directory.

Messages are published from a ``value`` column and read as ``message_id, sent_at, value``. The ID
is only for tracing a result back to its message; it is never used for grouping or ordering.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.schemas import CELL_MESSAGES
from ticketgrid.sources.files import exists, make_folder, glob_paths
from ticketgrid.sources.loads import AppendTable
from ticketgrid.sources.tables import read_stream

_KAFKA_SCHEME = "kafka://"
_OFFSET_BITS = 48


class Topic(Protocol):
    """A publish/subscribe topic in which every reader receives every message."""

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> bool:
        """Publish the messages. Return False if this batch is known to be already published."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files.

    There are no offsets, so a message ID is a hash of the send time, batch name and row ID.
    """

    path: str
    files_per_batch: int | None = None

    @cached_property
    def _table(self) -> AppendTable:
        return AppendTable(SparkSession.active(), self.path, CELL_MESSAGES)

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> bool:
        spark = messages.sparkSession
        batch_name = batch_name or uuid.uuid4().hex
        values = messages[["value"]]
        # Subscribers see files immediately, so skip messages written by interrupted attempts.
        attempts = self._table.shelves.tries(batch_name)
        existing_files = [
            file
            for load in attempts
            for file in glob_paths(spark, f"{load.path}/*.parquet")
        ]
        if existing_files:
            values = values.exceptAll(
                spark.read.parquet(*existing_files).select("value")
            )
        records = values.withColumn("sent_at", F.localtimestamp())
        row_id = F.monotonically_increasing_id()
        records = records.withColumn(
            "message_id", F.xxhash64("sent_at", F.lit(batch_name), row_id)
        )
        return self._table.append(batch_name, records)

    def read(self, spark: SparkSession) -> DataFrame:
        self._create(spark)
        return spark.read.schema(CELL_MESSAGES.ddl).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        self._create(spark)
        return read_stream(spark, self.path, CELL_MESSAGES, self.files_per_batch)

    def _create(self, spark: SparkSession) -> None:
        if not exists(spark, self.path):
            make_folder(spark, self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, with at-least-once publishing."""

    servers: str
    name: str
    messages_per_batch: int = 1_000_000

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> bool:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.select("value").write.format("kafka").options(**options).save()
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        return parse_kafka_records(
            spark.read.format("kafka").options(**self._source()).load()
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            **self._source(),
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }
        return parse_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _source(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. On a single-partition topic, the ID equals the offset."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        F.col("value").cast("string"),
    )


def open_topic(address: str, max_batch_size: int | None = None) -> Topic:
    """Open a Kafka topic for ``kafka://HOST:PORT[,HOST:PORT]/NAME``, or otherwise a `FolderTopic`.

    `max_batch_size` limits a subscriber's micro-batch to that many Kafka messages or files.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, max_batch_size)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://HOST:PORT/TOPIC, got {address!r}")
    return KafkaTopic(servers, name, max_batch_size or KafkaTopic.messages_per_batch)
