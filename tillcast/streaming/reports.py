"""Streaming jobs that deduplicate, enrich and score reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillcast.features.profiles import with_profile
from tillcast.functions import measures
from tillcast.functions.calendar import calendar_columns
from tillcast.functions.competition import COMPETITION_INPUTS, competition_columns
from tillcast.models.scoring import load_or_train_calendar_model, score_dates
from tillcast.operators.latest import earliest_per_key
from tillcast.operators.lookup import lookup
from tillcast.schemas import PROFILES, REPORT_FEED, typed_ddl
from tillcast.sources.files import materialize, work_folder
from tillcast.sources.tables import (
    BatchTable,
    KeyedTable,
    month_partition_filter,
    read_table,
)
from tillcast.streaming.runner import consume, reading_once
from tillcast.streaming.subscriber import StreamOptions, Subscriber

FIRST_REPORT_SCHEMA = (
    f"message_id bigint, {typed_ddl(REPORT_FEED.fields)}, day_key string"
)
ENRICHED_SCHEMA = """
    message_id bigint, store string, date date, sales int,
    storetype string, assortment string, storestate string,
    dayofweek int, week int, daysincompetition int, sales_per_customer double, holiday_flag int
"""
SCORED_SCHEMA = "message_id bigint, store string, date date, sales int, prediction double, residual double"


def stream_dedup_records(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Keep only the first report per store and date, no matter how late duplicates arrive.

    Previously seen keys are looked up in the output table, so no state accumulates on
    executors. If a duplicate arrives before the original, as can happen across topic
    partitions, the original replaces it in the table.
    """
    work_dir = work_folder(spark, work_dir, "stream_dedup_records")
    dedup_keys = ["store", "day_key"]
    table = KeyedTable(
        spark,
        f"{work_dir}/first_reports",
        FIRST_REPORT_SCHEMA,
        dedup_keys,
        by_month_of="date",
    )

    @reading_once
    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        def filter_to_batch_dates(stored_df: DataFrame) -> DataFrame:
            dates_df = materialize(batch_df.select("date").dropna().distinct())
            pruned_df = stored_df.filter(month_partition_filter(dates_df, "date"))
            return lookup(pruned_df, dates_df, ["date"], "message_id", "left_semi")

        seen_df = table.read_part(filter_to_batch_dates, before=batch_id)
        is_duplicate = expr(
            "new.store = seen.store AND new.date = seen.date AND new.message_id >= seen.message_id"
        )
        deduplicated_df = earliest_per_key(batch_df, table.keys, ["message_id"])
        table.upsert(
            deduplicated_df.alias("new").join(
                seen_df.alias("seen"), is_duplicate, "left_anti"
            ),
            batch_id,
        )

    subscriber = Subscriber(spark, data_dir, work_dir, options)
    report_stream = subscriber.typed(REPORT_FEED)
    # Reports with a null date are not duplicates of each other, so key them by message ID.
    keyed_stream = report_stream.withColumn(
        "day_key", expr("coalesce(string(date), string(message_id))")
    )
    consume(
        keyed_stream.select(*table.schema.names),
        table,
        deduplicate_batch,
        pace=subscriber.pace,
    )
    return table.read().drop("day_key")


def stream_enrich_records(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Enrich incoming reports with store profile attributes and stateless features.

    Profiles are reloaded for every micro-batch, so a long-running query picks up changes.
    """
    work_dir = work_folder(spark, work_dir, "stream_enrich_records")
    table = BatchTable(spark, f"{work_dir}/enriched", ENRICHED_SCHEMA)
    profile_cols = ["storetype", "assortment", "storestate", *COMPETITION_INPUTS]
    feature_exprs = {
        **calendar_columns(),
        **competition_columns(),
        "sales_per_customer": expr(measures.SALES_PER_CUSTOMER),
        "holiday_flag": expr(measures.HOLIDAY),
    }

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        profiles_df = read_table(spark, data_dir, PROFILES)
        enriched_df = with_profile(
            batch_df, profiles_df, profile_cols, spread_by="message_id"
        )
        table.append(enriched_df.withColumns(feature_exprs), batch_id)

    subscriber = Subscriber(spark, data_dir, work_dir, options)
    report_stream = subscriber.typed(REPORT_FEED)
    consume(report_stream, table, enrich_batch, pace=subscriber.pace)
    return table.read()


def stream_score_records(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = "calendar",
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score incoming reports with a saved sales model and compute the residuals.

    The model is trained on the loaded reports only if ``model_version`` has not been saved yet.
    """
    work_dir = work_folder(spark, work_dir, "stream_score_records")
    model = load_or_train_calendar_model(spark, data_dir, work_dir, model_version)
    table = BatchTable(spark, f"{work_dir}/scores", SCORED_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_dates(model, batch_df)
        table.append(
            scored_df.withColumn("residual", col("sales") - col("prediction")), batch_id
        )

    subscriber = Subscriber(spark, data_dir, work_dir, options)
    report_stream = subscriber.typed(REPORT_FEED)
    input_stream = report_stream.select("message_id", "store", "date", "sales")
    consume(input_stream, table, score_batch, pace=subscriber.pace)
    return table.read()
