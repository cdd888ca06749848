"""Streaming sources that read from a broker or replay captured messages from the data directory."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.messages import decode_as_feed
from tillcast.operators.validation import get_valid_messages
from tillcast.schemas import WIRE_MESSAGES, Feed, Table
from tillcast.sources.large_files import BoundedReader
from tillcast.sources.schema_registry import SchemaRegistry
from tillcast.sources.tables import table_path
from tillcast.sources.topics import Broker, FolderTopic
from tillcast.streaming.runner import TriggerPolicy


@dataclass(frozen=True)
class StreamOptions:
    """Options that control how a streaming job reads its topics.

    ``batch_messages`` limits the messages per topic in a micro-batch; the default scales
    with cluster size. With a trigger interval such as ``every="30 seconds"``, the job runs
    until stopped; otherwise it runs until the topics are drained. Without a ``broker``, it
    replays the messages captured in the data directory.
    """

    batch_messages: int | None = None
    every: str | None = None
    broker: Broker | None = None


@dataclass(frozen=True)
class Subscriber:
    """Creates the input streams for a single streaming query."""

    spark: SparkSession
    data_dir: str
    work_dir: str
    options: StreamOptions
    _readers: list[BoundedReader] = field(default_factory=list, init=False)

    @property
    def pace(self) -> TriggerPolicy:
        """The trigger policy for the query that reads this subscriber's streams."""
        return TriggerPolicy(self.options.every, self._cut_new_files)

    def rows(self, table: Table) -> DataFrame:
        """Stream a table from the data directory, including files added later."""
        if self.options.broker:
            raise ValueError(
                f"No topic carries {table.name}, so this job takes no broker"
            )
        topic = FolderTopic(self.spark, table_path(self.data_dir, table), table.schema)
        return self._from_folder(topic, table.name)

    def messages(self, feed: Feed) -> DataFrame:
        """Stream all messages from a topic, with string fields and ``error`` set on failed reads."""
        if self.options.broker is None:
            return self.rows(feed.capture)
        return decode_as_feed(
            self._from_broker(feed), self.registry(), feed.topic, feed.subject
        )

    def typed(self, feed: Feed) -> DataFrame:
        """Stream the valid messages from a topic, with typed fields."""
        return get_valid_messages(self.messages(feed), feed.fields)

    def binary_reports(self, feed: Feed) -> DataFrame:
        """Stream the raw, undecoded messages from a report topic."""
        if self.options.broker is None:
            return self.rows(WIRE_MESSAGES)
        return self._from_broker(feed)

    def registry(self) -> SchemaRegistry:
        return (self.options.broker or Broker.in_folder(self.work_dir)).registry(
            self.spark
        )

    def _from_broker(self, feed: Feed) -> DataFrame:
        topic = self.options.broker.topic(self.spark, feed.topic)
        if isinstance(topic, FolderTopic):
            return self._from_folder(topic, feed.topic)
        return topic.stream(self.options.batch_messages)

    def _from_folder(self, topic: FolderTopic, source_name: str) -> DataFrame:
        large_files_dir = f"{self.work_dir}/large_files/{source_name}"
        self._readers.append(
            reader := BoundedReader(topic, large_files_dir, self.options.batch_messages)
        )
        return reader.stream()

    def _cut_new_files(self) -> None:
        for reader in self._readers:
            reader.cut_new_files()
