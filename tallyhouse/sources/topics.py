"""Kafka-backed and file-backed implementations of the event topic. Both use the same message schema."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.metrics.messages import encode_events
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import freeing_scratch, materialize
from tallyhouse.schemas import MESSAGES_SCHEMA
from tallyhouse.sources.replay import split_into_ranges

EVENTS_PER_SLICE = 20_000_000

# A Kafka message ID packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 47


class Topic(Protocol):
    """Interface for publishing events and consuming them as messages."""

    @property
    def keeps_order(self) -> bool:
        """Whether consumers receive micro-batches in arrival order, which retention requires."""

    def publish(self, events: DataFrame) -> None:
        """Publish events as JSON messages keyed by session and ordered by ``received_at`` within each session."""

    def subscribe(self) -> DataFrame:
        """Stream messages, starting from the earliest unless the consumer has a checkpoint."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each publish is atomic, and its IDs and file names follow arrival order.

    Each publish writes a folder named after its first message ID, which is greater than all previous IDs.
    """

    folder: Folder
    max_bytes_per_batch: int | None = None

    @property
    def keeps_order(self) -> bool:
        # With a batch size limit, Spark picks files by modification time, which depends on task completion order.
        return not self.max_bytes_per_batch

    def publish(self, events: DataFrame) -> None:
        # Sorting by time orders every session while spreading a skewed session across all tasks.
        # The source partition ID acts as a salt when many events share a timestamp.
        partitioned_df = events.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionByRange("received_at", "origin")
        sorted_df = partitioned_df.sortWithinPartitions("received_at")
        first_id = self._next_id()
        message_id = F.monotonically_increasing_id() + first_id
        # Readers ignore paths that start with an underscore.
        staging_dir = self.folder / f"_{uuid.uuid4().hex}"
        encode_events(sorted_df).select(
            message_id.alias("message_id"), "*"
        ).write.parquet(staging_dir.path)
        if not staging_dir.claim(self.folder / f"{first_id:019d}"):
            raise RuntimeError(
                f"Another publisher has added to {self.folder.path} meanwhile; publish again"
            )

    def read(self) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return self.folder.spark.read.schema(MESSAGES_SCHEMA).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def subscribe(self) -> DataFrame:
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no topic at {self.folder.path}")
        reader = self.folder.spark.readStream.schema(MESSAGES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        # The file stream source accepts a single file only as a glob, and the same glob also matches a directory.
        parent, separator, name = self.folder.path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def _next_id(self) -> int:
        latest = max(filter(str.isdigit, self.folder.names()), default=None)
        if latest is None:
            return 0
        return (
            FolderTopic(self.folder / latest).read().agg(F.max("message_id")).first()[0]
            or int(latest)
        ) + 1


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires the ``spark-sql-kafka-0-10`` package, whose sink is at-least-once."""

    spark: SparkSession
    servers: str
    name: str
    max_messages_per_batch: int | None = None
    keeps_order = True

    def publish(self, events: DataFrame) -> None:
        with freeing_scratch():
            for records_df in encode_kafka_slices(events):
                writer = records_df.write.format("kafka")
                writer.option("kafka.bootstrap.servers", self.servers).option(
                    "topic", self.name
                ).save()

    def subscribe(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        if self.max_messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.max_messages_per_batch)
        return from_kafka_records(
            reader.load(subscribe=self.name, startingOffsets="earliest")
        )


def encode_kafka_slices(
    events: DataFrame, events_per_slice: int = EVENTS_PER_SLICE
) -> list[DataFrame]:
    """Encode events as Kafka records in consecutive arrival-time slices, to be sent sequentially.

    This preserves per-session order and limits each task's sort to one slice, even for a skewed session.
    Events with a null arrival time are unordered and come last.
    """
    n_slices = events.count() // events_per_slice + 1
    # Materialize in time order so that each slice reads only its own files.
    sorted_df = materialize(
        events.withColumn("origin", F.spark_partition_id()).sort(
            "received_at", "origin"
        )
    )
    slice_dfs = split_into_ranges(
        sorted_df.where("received_at is not null"), "received_at", n_slices
    )
    return [
        *map(to_kafka_records, slice_dfs),
        _to_kafka_records(sorted_df.where("received_at is null")),
    ]


def to_kafka_records(events: DataFrame) -> DataFrame:
    """Repartition by key, sort and encode events. Kafka preserves a key's order only within a single producer."""
    return _to_kafka_records(
        events.repartition(F.coalesce("session_id", "event_id")).sortWithinPartitions(
            "received_at"
        )
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records_df.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("received_at"),
    )


def _to_kafka_records(events: DataFrame) -> DataFrame:
    return encode_events(events).selectExpr("msg_key as key", "msg_value as value")
