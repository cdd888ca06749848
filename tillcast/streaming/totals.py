"""Streaming aggregations over topics, kept in Spark's state store and upserted into a table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date

from tillcast.features.stores import shop_average_aggregates
from tillcast.schemas import FEEDS, REPORT_FEED
from tillcast.sources.files import work_folder
from tillcast.streaming.runner import upsert_totals
from tillcast.streaming.subscriber import StreamOptions, Subscriber


def stream_drain_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Drain the three topics and report consumer progress per topic partition.

    ``skipped`` counts failed reads; field values are not validated here. ``last_message_id``
    and ``last_sent_at`` show how far each partition has been consumed.
    """
    work_dir = work_folder(spark, work_dir, "stream_drain_progress")
    keys = ["topic", "topic_partition"]
    subscriber = Subscriber(spark, data_dir, work_dir, options)
    progress_stream = (
        _union_envelopes(subscriber)
        .groupBy(*keys)
        .agg(
            count_if(~col("failed")).alias("delivered"),
            count_if("failed").alias("skipped"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    return upsert_totals(progress_stream, f"{work_dir}/progress", keys, subscriber.pace)


def stream_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count messages per topic and send date, no matter how late they arrive.

    A low ``messages`` count or a high ``errored`` count for a day suggests a producer outage.
    """
    work_dir = work_folder(spark, work_dir, "stream_daily_arrivals")
    subscriber = Subscriber(spark, data_dir, work_dir, options)
    daily_counts_stream = (
        _union_envelopes(subscriber)
        .groupBy("topic", to_date("sent_at").alias("sent_day"))
        .agg(count("*").alias("messages"), count_if("failed").alias("errored"))
    )
    return upsert_totals(
        daily_counts_stream,
        f"{work_dir}/arrivals",
        ["topic", "sent_day"],
        subscriber.pace,
    )


def stream_shop_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain per-store running averages from the report stream without rereading history.

    The state holds a few sums per store, and each micro-batch writes only the updated stores.
    """
    work_dir = work_folder(spark, work_dir, "stream_shop_averages")
    subscriber = Subscriber(spark, data_dir, work_dir, options)
    averages_stream = (
        subscriber.typed(REPORT_FEED)
        .groupBy("store")
        .agg(
            count("*").alias("reports"),
            F.max("date").alias("last_date"),
            *shop_average_aggregates(
                "shopavg_open",
                "shopavg_salespercustomer",
                "shopsales_promo",
                "shopsales_saturday",
            ),
        )
    )
    return upsert_totals(
        averages_stream, f"{work_dir}/shop_averages", ["store"], subscriber.pace
    )


def _union_envelopes(subscriber: Subscriber) -> DataFrame:
    streams = (
        subscriber.messages(feed).select(
            lit(feed.topic).alias("topic"),
            "topic_partition",
            "message_id",
            "sent_at",
            col("error").isNotNull().alias("failed"),
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.union, streams)
