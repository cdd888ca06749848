"""Ingest binary topic messages into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.wire import utf8_or_null
from tillcast.ingest.feeds import FeedLoader, report_stamps
from tillcast.operators.lookup import materialize_if_large
from tillcast.operators.messages import decode_as_feed, decode_messages
from tillcast.schemas import REPORT_FEED, WIRE_MESSAGES
from tillcast.sources.files import work_folder
from tillcast.sources.schema_registry import SchemaRegistry, subject_for_topic
from tillcast.sources.tables import BatchTable
from tillcast.streaming.runner import TriggerPolicy, consume, reading_once
from tillcast.streaming.subscriber import StreamOptions, Subscriber


def decode_topic(
    messages: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    work_dir: str,
    trigger_policy: TriggerPolicy = TriggerPolicy(),
) -> DataFrame:
    """Decode a stream into a table and quarantine the raw payloads of undecodable messages.

    The table uses the fields of the topic's latest schema and evolves when that schema changes.
    """
    spark = messages.sparkSession
    fields_ddl = ", ".join(
        f"{name} string" for name in registry.latest(subject_for_topic(topic)).fields
    )
    schema = f"message_id bigint, message_key string, schema_id bigint, status string, {fields_ddl}"
    table = BatchTable(spark, f"{work_dir}/decoded", schema).create(evolve=True)
    quarantine = BatchTable(
        spark, f"{work_dir}/quarantine", f"{WIRE_MESSAGES.schema}, status string"
    ).create()

    @reading_once
    def process_batch(payloads: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(payloads, registry, topic)
        table.append(
            decoded.withColumn("message_key", utf8_or_null(col("message_key"))),
            batch_id,
        )
        failures = (
            table.read_batch(batch_id)
            .filter("status != 'ok'")
            .select("message_id", "status")
        )
        quarantine.append_if_any(
            payloads.join(materialize_if_large(failures), "message_id"), batch_id
        )

    consume(messages, table, process_batch, pace=trigger_policy)
    return table.read()


def decode_wire_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Decode the binary report topic, flagging undecodable messages without failing the stream.

    Each message produces a row with a ``status``; its fields remain strings. Undecodable payloads
    are also quarantined unmodified, so they can be replayed once the failure is diagnosed.
    """
    work_dir = work_folder(spark, work_dir, "decode_wire_messages")
    subscriber = Subscriber(spark, data_dir, work_dir, options)
    messages = subscriber.binary_reports(REPORT_FEED)
    decoded = decode_topic(
        messages, subscriber.registry(), REPORT_FEED.topic, work_dir, subscriber.pace
    )
    return decoded.drop("schema_id")


def ingest_wire_records(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = REPORT_FEED.topic,
    subject: str | None = None,
    table: str | None = None,
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Decode and validate the binary report topic, appending directly to a typed table.

    Undecodable payloads are quarantined unmodified as read errors.
    """
    work_dir = work_folder(spark, work_dir, "ingest_wire_records")
    subscriber = Subscriber(spark, data_dir, work_dir, options)
    feed = REPORT_FEED.named(topic, subject)
    decoded = decode_as_feed(
        subscriber.binary_reports(feed), subscriber.registry(), topic, subject
    )
    return FeedLoader(subscriber, feed, table, report_stamps()).run(decoded)
