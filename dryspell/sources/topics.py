"""JSON message topics backed by Kafka or by a directory.

Consumers receive `msg_offset`, `arrived_at` and `payload`. Producers also supply a `message_key`.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size

from dryspell.schemas import MESSAGES
from dryspell.sources import folders

MAX_KAFKA_PARTITIONS = 2**16


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def publish(self, messages: DataFrame, batch: int | str | None = None) -> None:
        """Publish messages. `batch` is an idempotency key for topics that support deduplication."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    servers: str
    name: str
    messages_per_batch: int = 5_000_000

    def stream(self, spark: SparkSession) -> DataFrame:
        records = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .options(
                subscribe=self.name,
                startingOffsets="earliest",
                maxOffsetsPerTrigger=self.messages_per_batch,
            )
            .load()
        )
        return from_kafka_records(records)

    def publish(self, messages: DataFrame, batch: int | str | None = None) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    `msg_offset` is unique across the topic and preserves order within a partition, and therefore within a station.
    """
    return records.selectExpr(
        f"offset * {MAX_KAFKA_PARTITIONS} + partition AS msg_offset",
        "timestamp AS arrived_at",
        "CAST(value AS STRING) AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka key/value records.

    Kafka only guarantees ordering per producer, so all messages with the same key are sent by one task.
    """
    ordered = messages.repartition("message_key").sortWithinPartitions("msg_offset")
    return ordered.selectExpr(
        "encode(message_key, 'UTF-8') AS key", "encode(payload, 'UTF-8') AS value"
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is atomic, and idempotent when `batch` is given."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(MESSAGES).parquet(f"{self.path}/delivery-*")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        folders.create(spark, self.path)
        return spark.read.schema(f"{MESSAGES}, message_key string").parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, batch: int | str | None = None) -> None:
        spark = messages.sparkSession
        path = f"{self.path}/delivery-{uuid.uuid4().hex if batch is None else batch}"
        if not folders.exists(spark, path):
            records = messages.select(
                "msg_offset", "arrived_at", "payload", "message_key"
            )
            folders.commit_hidden(spark, folders.write_hidden(records, self.path), path)


def stream_archive(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an existing Parquet file or directory as a stream, without copying it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The streaming file source only accepts a single file if it is given as a glob pattern.
    return spark.readStream.schema(schema).parquet(f"{parent}/{{{name}}}")


def replay_archive(
    archive: DataFrame, arrival_column: str, num_batches: int, folder: str
) -> Iterator[DataFrame]:
    """Replay an archive into `folder` in two or more batches, yielding the stream after each one.

    `arrival_column` is the numeric or timestamp column that defines the original order.
    """
    spark = archive.sparkSession
    position = col(arrival_column).cast("long")
    quantiles = [step / num_batches for step in range(1, num_batches)]
    boundaries = archive.agg(percentile_approx(position, quantiles)).first()[0] or [0]
    batched = archive.withColumn(
        "number", size(F.filter(lit(boundaries), lambda boundary: boundary < position))
    )
    staging_path = folders.write_hidden(batched, folder, "number")
    for batch_index in range(num_batches):
        if folders.exists(spark, f"{staging_path}/number={batch_index}"):
            folders.commit_hidden(
                spark,
                f"{staging_path}/number={batch_index}",
                f"{folder}/delivery-{batch_index}",
            )
            yield spark.readStream.schema(archive.schema).parquet(
                f"{folder}/delivery-*"
            )
