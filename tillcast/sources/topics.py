"""Message topics backed by Kafka or by a directory of Parquet files."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    localtimestamp,
    monotonically_increasing_id,
    pmod,
)

from tillcast.schemas import WIRE_MESSAGES
from tillcast.settings import BATCH_BYTES_PER_CORE, BATCH_MESSAGES_PER_CORE, cores
from tillcast.sources.files import (
    exists,
    make_folder,
    glob_paths,
    move,
    validate_folder_name,
    overwrite_output,
)
from tillcast.sources.schema_registry import SchemaRegistry

_KAFKA_PREFIX = "kafka://"


def batch_bytes(spark: SparkSession) -> int:
    """Return the default byte limit per micro-batch for file-backed topics."""
    return BATCH_BYTES_PER_CORE.get(spark) * cores(spark)


class Topic(Protocol):
    """A topic of binary messages, with the columns of ``schemas.WIRE_MESSAGES``."""

    def publish(self, messages_df: DataFrame, delivery: str | None = None) -> None:
        """Publish messages from the ``message_key`` and ``payload`` columns.

        File-backed topics use ``delivery``, if given, as an idempotency key for exactly-once
        writes across retries. Kafka writes are at-least-once.
        """

    def stream(self, batch_messages: int | None = None) -> DataFrame:
        """Stream from the beginning in micro-batches of at most ``batch_messages`` messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of at most ``segment_messages`` messages each.

    Each micro-batch reads one or more whole files. Files are not read in message order, so
    every consumer in this package orders messages by their own fields.
    """

    spark: SparkSession
    path: str
    schema: str = WIRE_MESSAGES.schema
    segment_messages: int = 1_000_000
    partitions: int = 2

    def publish(self, messages_df: DataFrame, delivery: str | None = None) -> None:
        """Append messages with IDs above the current maximum, assigning partitions by key hash.

        A delivery is first written in full to a staging directory hidden from readers. Its files
        are then moved into the topic one at a time. The staging directory is kept as a commit
        marker, so retries do not create duplicates.
        """
        staging_dir = f"{self.path}/_deliveries/{validate_folder_name(delivery or uuid.uuid4().hex)}"
        if not exists(self.spark, f"{staging_dir}/_SUCCESS"):
            records_df = self._enveloped(messages_df)
            overwrite_output(
                records_df,
                staging_dir,
                "parquet",
                maxRecordsPerFile=self.segment_messages,
            )
        for staged_file in glob_paths(self.spark, f"{staging_dir}/*.parquet"):
            move(
                self.spark, staged_file, f"{self.path}/{staged_file.rpartition('/')[2]}"
            )

    def _enveloped(self, messages_df: DataFrame) -> DataFrame:
        with_id_df = messages_df.withColumn(
            "message_id", monotonically_increasing_id() + self._last_position() + 1
        )
        partition_key = coalesce(
            "message_key", col("message_id").cast("string").cast("binary")
        )
        return with_id_df.select(
            "message_id",
            pmod(F.hash(partition_key), self.partitions).alias("topic_partition"),
            localtimestamp().alias("sent_at"),
            "message_key",
            "payload",
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, batch_messages: int | None = None) -> DataFrame:
        if batch_messages:
            return self.files(
                maxFilesPerTrigger=max(batch_messages // self.segment_messages, 1)
            )
        return self.files(maxBytesPerTrigger=batch_bytes(self.spark))

    def files(self, **rate_limit: int) -> DataFrame:
        """Stream whole files, limited by ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``."""
        # Use a glob pattern so the path can be either a single file or a directory.
        parent, _, name = self.path.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(self.schema).options(**rate_limit)
        # By default, Spark skips files that are more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{parent or '.'}/{{{name}}}"
        )

    def _last_position(self) -> int:
        """Return the highest assigned message ID, or 0 if there are no messages.

        Staged files are included because interrupted deliveries already have IDs assigned.
        """
        patterns = (f"{self.path}/*.parquet", f"{self.path}/_deliveries/*/*.parquet")
        if not (
            paths := [
                pattern for pattern in patterns if glob_paths(self.spark, pattern)
            ]
        ):
            return 0
        messages_df = self.spark.read.schema(self.schema).parquet(*paths)
        return messages_df.agg(F.max("message_id")).first()[0] or 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka`` package."""

    # Offsets are per partition; this stride makes message IDs unique across partitions.
    MAX_PARTITIONS = 4096

    spark: SparkSession
    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame, delivery: str | None = None) -> None:
        records_df = messages_df.selectExpr("message_key AS key", "payload AS value")
        options = {"topic": self.name, "kafka.acks": "all", **self._connection()}
        records_df.write.format("kafka").options(**options).save()

    def stream(self, batch_messages: int | None = None) -> DataFrame:
        max_offsets = batch_messages or BATCH_MESSAGES_PER_CORE.get(self.spark) * cores(
            self.spark
        )
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max_offsets,
            **self._connection(),
        }
        return self.as_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    @classmethod
    def as_messages(cls, records_df: DataFrame) -> DataFrame:
        """Map Spark's Kafka source columns to the topic message schema, with timestamps in UTC."""
        return records_df.selectExpr(
            f"offset * {cls.MAX_PARTITIONS} + partition AS message_id",
            "partition AS topic_partition",
            "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros(timestamp) sent_at",
            "key AS message_key",
            "value AS payload",
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class Broker:
    """Connection settings for the binary topics and their schema registry directory.

    ``topics`` is ``kafka://host:port,host:port`` or a directory with one subdirectory per topic.
    ``kafka_options`` are passed to Spark's Kafka source and sink. To read existing topics,
    first import their schemas with ``import_topic_schemas``.
    """

    topics: str
    schemas: str
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def in_folder(cls, folder: str) -> "Broker":
        return cls(f"{folder}/topics", f"{folder}/schemas")

    def topic(self, spark: SparkSession, name: str) -> Topic:
        """Return the named topic. A file-backed topic is created if it does not exist."""
        if self.topics.startswith(_KAFKA_PREFIX):
            return KafkaTopic(
                spark, name, self.topics.removeprefix(_KAFKA_PREFIX), self.kafka_options
            )
        make_folder(spark, f"{self.topics}/{validate_folder_name(name)}")
        return FolderTopic(spark, f"{self.topics}/{name}")

    def registry(self, spark: SparkSession) -> SchemaRegistry:
        """Return the schema registry with the three feed schemas registered."""
        return SchemaRegistry(spark, self.schemas).register_feeds()
