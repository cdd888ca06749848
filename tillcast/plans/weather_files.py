"""End-to-end weather ingestion, from per-state files to the typed table."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.ingest.csv_files import publish_new_files, weather_lines
from tillcast.ingest.feeds import FeedLoader
from tillcast.schemas import WEATHER_FEED, WEATHER_FILES
from tillcast.sources.csv_folder import ensure_unpacked_folder
from tillcast.sources.files import work_folder
from tillcast.sources.topics import Broker
from tillcast.streaming.subscriber import StreamOptions, Subscriber


def deliver_weather_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    broker: Broker | None = None,
    work_dir: str | None = None,
    batch_messages: int | None = None,
) -> DataFrame:
    """Merge the weather files, publish them to their topic and load the topic into the table.

    ``folder`` defaults to the files captured in the data directory. Each file is delivered
    once, so a rerun only resumes interrupted work and processes new files. Returns all loaded
    readings.
    """
    work_dir = work_folder(spark, work_dir, "deliver_weather_files")
    folder = folder or ensure_unpacked_folder(spark, data_dir, WEATHER_FILES, work_dir)
    broker = broker or Broker.in_folder(work_dir)
    publish_new_files(spark, folder, broker, WEATHER_FEED, work_dir, weather_lines)
    subscriber = Subscriber(
        spark, data_dir, work_dir, StreamOptions(batch_messages, broker=broker)
    )
    return FeedLoader(subscriber, WEATHER_FEED).run().drop("message_id")
