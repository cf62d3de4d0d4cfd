"""Topics that connect the feed to its consumers, backed by Kafka or a folder.

Both implementations read and write rows matching ``schema.MESSAGES``.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from kerbflow.schema import MESSAGES
from kerbflow.sources.tables import stream_parquet, table_path
from kerbflow.workspace import SharedPath

KAFKA_FORMAT = "kafka"

# Default topic for the feed and the monitors.
DEFAULT_TOPIC_NAME = "vehicles_topic"

# Per-core sizing for Kafka reads: the maximum messages per micro-batch (about ten seconds of
# parsing), and the number of tasks that a hot partition is split into.
OFFSETS_PER_CORE = 500_000
TASKS_PER_CORE = 2

# Called with a batch of messages and a batch name that is stable across retries.
Publisher = Callable[[DataFrame, str], None]


class Topic(Protocol):
    def subscribe(
        self, spark: SparkSession, job_folder: str, only_new: bool = False
    ) -> DataFrame:
        """Stream all messages, or only those published since the job was first started."""

    def publisher(self, spark: SparkSession) -> Publisher:
        """Initialize the topic for subscribers and return a function that publishes to it."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, batched by ``stream_parquet``. Publishing is exactly-once."""

    path: str
    batch_bytes: int | None = None

    def subscribe(
        self, spark: SparkSession, job_folder: str, only_new: bool = False
    ) -> DataFrame:
        messages = stream_parquet(spark, self.path, MESSAGES, self.batch_bytes)
        if only_new:
            # The marker records the first start time, so restarts do not skip messages sent since.
            folder = SharedPath(spark, job_folder)
            folder.make_marker("subscribed")
            subscribed_at = timestamp_millis(lit(folder.modified_millis("subscribed")))
            messages = messages.filter(
                col("_metadata.file_modification_time") >= subscribed_at
            )
        return messages

    def publisher(self, spark: SparkSession) -> Publisher:
        folder = SharedPath(spark, self.path)
        folder.make_folder("_sending")

        def publish(messages: DataFrame, batch_name: str) -> None:
            if not folder.has(batch_name):
                staging_dir = f"_sending/{uuid.uuid4().hex}"
                messages.write.parquet(f"{self.path}/{staging_dir}")
                folder.move(staging_dir, batch_name)

        return publish

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(MESSAGES).parquet(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package. Publishing is at-least-once.

    ``options`` are passed to the connector. Unless overridden, ``maxOffsetsPerTrigger`` limits
    the batch size and ``minPartitions`` spreads a hot partition across all cores.
    """

    servers: str
    name: str = DEFAULT_TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, job_folder: str, only_new: bool = False
    ) -> DataFrame:
        num_cores = spark.sparkContext.defaultParallelism
        records = (
            spark.readStream.format(KAFKA_FORMAT)
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.name)
            .option("startingOffsets", "latest" if only_new else "earliest")
            .option("maxOffsetsPerTrigger", OFFSETS_PER_CORE * num_cores)
            .option("minPartitions", TASKS_PER_CORE * num_cores)
            .options(**self.options)
            .load()
        )
        return records.select(
            col("partition").cast("bigint").alias("topic_partition"),
            col("offset").alias("topic_offset"),
            col("timestamp").alias("ingest_time"),
            col("value").alias("payload"),
        )

    def publisher(self, spark: SparkSession) -> Publisher:
        def publish(messages: DataFrame, batch_name: str) -> None:
            writer = messages.select(col("payload").alias("value")).write.format(
                KAFKA_FORMAT
            )
            writer.option("kafka.bootstrap.servers", self.servers).option(
                "topic", self.name
            )
            writer.options(**self.options).mode("append").save()

        return publish


def stored_topic(data_dir: str, batch_bytes: int | None = None) -> FolderTopic:
    """Return a topic backed by the messages table in ``data_dir``."""
    return FolderTopic(table_path(data_dir, "vehicle_messages"), batch_bytes)
