"""Stream-stream joins whose results are independent of arrival order.

Spark's built-in stream-stream outer joins require a watermark and drop data that arrives
after it. Here both topics are unioned into one query. Each report is written immediately
with the data available so far, then updated when a matching message arrives on the other side.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from tillcast.features.profiles import with_profile
from tillcast.features.weather import STATE_DATE_KEYS, get_keyed_readings
from tillcast.functions.times import timestamp_literal
from tillcast.operators.as_of import join_as_of
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.schemas import PROFILE_FEED, PROFILES, REPORT_FEED, WEATHER_FEED
from tillcast.sources.files import materialize, work_folder
from tillcast.sources.tables import KeyedTable, month_partition_filter, read_table
from tillcast.streaming.runner import consume, reading_once
from tillcast.streaming.subscriber import StreamOptions, Subscriber

READING_SCHEMA = """
    message_id bigint, storestate string, date date, maxtemperaturec int, precipitationmm double
"""
WITH_WEATHER_SCHEMA = """
    message_id bigint, store string, date date, sales int, storestate string,
    readings bigint, mean_maxtemp double, mean_precip double
"""
_STORE_MESSAGE_SCHEMA = "message_id bigint, store string, sent_at timestamp_ntz"
_PROFILE_VALUES_SCHEMA = (
    "storetype string, assortment string, competitiondistance int, promo2 boolean"
)
CHANGE_SCHEMA = f"{_STORE_MESSAGE_SCHEMA}, {_PROFILE_VALUES_SCHEMA}"
WITH_PROFILE_SCHEMA = (
    f"{_STORE_MESSAGE_SCHEMA}, profile_message_id bigint, {_PROFILE_VALUES_SCHEMA}"
)


def stream_join_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join reports to weather by state and date, updating them when late readings arrive.

    Reports are written immediately, with ``readings`` set to 0 if none match yet. Multiple
    readings for a state and date are averaged, so the join never duplicates reports.
    """
    work_dir = work_folder(spark, work_dir, "stream_join_weather")
    readings_table = _message_keyed_table(
        spark, f"{work_dir}/readings", READING_SCHEMA, "date"
    ).create()
    joined_table = _message_keyed_table(
        spark, f"{work_dir}/with_weather", WITH_WEATHER_SCHEMA, "date"
    )
    report_cols = ["message_id", "store", "date", "sales"]

    def make_state_date_filter(df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        def apply_filter(stored_df: DataFrame) -> DataFrame:
            keys_df = materialize(df.select(*STATE_DATE_KEYS).dropna().distinct())
            pruned_df = stored_df.filter(month_partition_filter(keys_df, "date"))
            return lookup(
                pruned_df, keys_df, STATE_DATE_KEYS, "message_id", "left_semi"
            )

        return apply_filter

    @reading_once
    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings_df = batch_df.filter("NOT is_report")
        readings_table.upsert(new_readings_df, batch_id)
        profiles_df = read_table(spark, data_dir, PROFILES)
        reports_df = batch_df.filter("is_report").select(*report_cols)
        new_reports_df = with_profile(
            reports_df, profiles_df, ["storestate"], spread_by="message_id"
        )
        stale_reports_df = joined_table.read_part(
            make_state_date_filter(new_readings_df), before=batch_id
        ).select(*new_reports_df.columns)
        affected_keys_df = new_reports_df.select(*STATE_DATE_KEYS).union(
            new_readings_df.select(*STATE_DATE_KEYS)
        )
        daily_weather_df = (
            readings_table.read_part(
                make_state_date_filter(affected_keys_df), before=batch_id + 1
            )
            .groupBy(*STATE_DATE_KEYS)
            .agg(
                count("*").alias("readings"),
                avg("maxtemperaturec").alias("mean_maxtemp"),
                avg("precipitationmm").alias("mean_precip"),
            )
        )
        joined_df = lookup(
            new_reports_df.unionByName(stale_reports_df),
            materialize_if_large(daily_weather_df),
            STATE_DATE_KEYS,
            "message_id",
        )
        joined_table.upsert(joined_df.fillna({"readings": 0}), batch_id)

    subscriber = Subscriber(spark, data_dir, work_dir, options)
    report_stream = subscriber.typed(REPORT_FEED)
    weather_stream = get_keyed_readings(subscriber.typed(WEATHER_FEED))
    combined_stream = _union_with_report_flag(
        report_stream.select(*report_cols),
        weather_stream.select(*readings_table.schema.names),
    )
    consume(combined_stream, joined_table, join_batch, pace=subscriber.pace)
    return joined_table.read()


def stream_profile_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join each report to its store profile as of ``sent_at``, even if the profile arrives late.

    A profile change updates that store's existing reports sent between it and the next change.
    """
    work_dir = work_folder(spark, work_dir, "stream_profile_as_of")
    changes_table = _message_keyed_table(
        spark, f"{work_dir}/profile_changes", CHANGE_SCHEMA
    ).create()
    joined_table = _message_keyed_table(
        spark, f"{work_dir}/with_profile", WITH_PROFILE_SCHEMA, "sent_at"
    )
    report_cols = ["message_id", "store", "sent_at"]
    profile_col_map = {
        name: name for name in changes_table.schema.names if name not in report_cols
    }

    @reading_once
    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        def filter_to_batch_stores(stored_df: DataFrame) -> DataFrame:
            stores_df = materialize_if_large(batch_df.select("store").distinct())
            return lookup(stored_df, stores_df, ["store"], "message_id", "left_semi")

        def filter_to_stale_reports(stored_df: DataFrame) -> DataFrame:
            intervals_df = materialize(
                _get_affected_intervals(new_changes_df, existing_changes_df)
            )
            pruned_df = stored_df.filter(
                month_partition_filter(intervals_df, "since", "until")
            )
            candidates_df = lookup(
                pruned_df, intervals_df, ["store"], "message_id", "inner"
            )
            return candidates_df.filter("sent_at BETWEEN since AND until")

        new_changes_df = batch_df.filter("NOT is_report").select(
            *changes_table.schema.names
        )
        changes_table.upsert(new_changes_df, batch_id)
        existing_changes_df = changes_table.read_part(
            filter_to_batch_stores, before=batch_id
        )
        stale_reports_df = joined_table.read_part(
            filter_to_stale_reports, before=batch_id
        )
        joined_df = join_as_of(
            batch_df.filter("is_report")
            .select(*report_cols)
            .union(stale_reports_df.select(*report_cols)),
            existing_changes_df.union(new_changes_df),
            key="store",
            time="sent_at",
            question_id="message_id",
            values={"profile_message_id": "message_id", **profile_col_map},
            tie_breakers=["message_id"],
        )
        joined_table.upsert(joined_df, batch_id)

    subscriber = Subscriber(spark, data_dir, work_dir, options)
    report_stream = subscriber.typed(REPORT_FEED)
    profile_stream = subscriber.typed(PROFILE_FEED)
    combined_stream = _union_with_report_flag(
        report_stream.select(*report_cols),
        profile_stream.select(*changes_table.schema.names),
    )
    consume(combined_stream, joined_table, join_batch, pace=subscriber.pace)
    return joined_table.read()


def _message_keyed_table(
    spark: SparkSession, path: str, schema: str, month_partition_col: str | None = None
) -> KeyedTable:
    return KeyedTable(spark, path, schema, ["message_id"], month_partition_col)


def _get_affected_intervals(
    new_changes_df: DataFrame, existing_changes_df: DataFrame
) -> DataFrame:
    """Return the time interval affected by new profile changes for each store.

    It runs from the earliest new change to the first existing change after the latest new
    one, and is open-ended if there is no such change.
    """
    bounds_df = new_changes_df.groupBy("store").agg(
        F.min("sent_at").alias("since"), F.max("sent_at").alias("last")
    )
    joined_df = lookup(
        existing_changes_df.union(new_changes_df),
        materialize_if_large(bounds_df),
        ["store"],
        "message_id",
        "inner",
    )
    later_sent_at = when(col("sent_at") > col("last"), col("sent_at"))
    interval_end = coalesce(F.min(later_sent_at), timestamp_literal(datetime.max))
    return joined_df.groupBy("store", "since").agg(interval_end.alias("until"))


def _union_with_report_flag(reports_df: DataFrame, other_df: DataFrame) -> DataFrame:
    return reports_df.withColumn("is_report", lit(True)).unionByName(
        other_df.withColumn("is_report", lit(False)), allowMissingColumns=True
    )
