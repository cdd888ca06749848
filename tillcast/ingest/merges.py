"""Deduplicate and upsert records to keep one current row per business key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from tillcast.features.profiles import get_current_profiles
from tillcast.operators.latest import latest_per_key
from tillcast.operators.validation import get_valid_messages
from tillcast.schemas import (
    PROFILE_FEED,
    PROFILES,
    REPORT_FEED,
    REPORTS,
    Feed,
    typed_ddl,
)
from tillcast.sources.files import materialize, work_folder
from tillcast.sources.tables import KeyedTable, read_table

STORE_DATE_KEYS = ["store", "date"]


def upsert_changes(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Upsert changes as full-row replacements and return the table with each row's ``action``.

    The action is ``inserted``, ``updated``, ``unchanged`` or ``kept`` (no matching change row).
    Only inserted and updated rows are written.
    """
    value_columns = [name for name in table.schema.names if name not in table.keys]
    existing = table.read()
    stored_values = existing.select(
        *table.keys, struct(*value_columns).alias("_stored")
    )
    action = (
        when(col("_stored").isNull(), "inserted")
        .when(col("_stored") == struct(*value_columns), "unchanged")
        .otherwise("updated")
    )
    classified = materialize(
        changes.join(stored_values, table.keys, "left").select(
            *table.schema.names, action.alias("action")
        )
    )
    table.upsert(classified.filter("action != 'unchanged'"))
    unmatched = existing.join(classified, table.keys, "left_anti").withColumn(
        "action", lit("kept")
    )
    return classified.unionByName(unmatched)


def dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest report for each store and date, with a count of its ``versions``.

    Reports with a null date are never treated as duplicates, so all of them are kept.
    """
    reports = read_table(spark, data_dir, REPORTS)
    keyed = reports.withColumn("_undated", expr("if(date IS NULL, id, NULL)"))
    latest = latest_per_key(
        keyed, [*STORE_DATE_KEYS, "_undated"], ["event_timestamp", "id"], "versions"
    )
    return latest.drop("_undated")


def upsert_records(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected reports from the topic, keeping one row per store and date.

    The target table is seeded with the latest loaded reports. Null dates are excluded.
    """
    work_dir = work_folder(spark, work_dir, "upsert_records")
    reports = read_table(spark, data_dir, REPORTS).filter("date IS NOT NULL")
    table = KeyedTable(
        spark, f"{work_dir}/reports", typed_ddl(REPORT_FEED.fields), STORE_DATE_KEYS
    )
    table.seed(latest_per_key(reports, STORE_DATE_KEYS, ["event_timestamp", "id"]))
    return upsert_changes(
        table, _get_latest_messages(spark, data_dir, REPORT_FEED, STORE_DATE_KEYS)
    )


def upsert_store_profiles(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert master data from the topic, keeping one current profile per store.

    A store's most recently sent valid message replaces its entire profile. Returns the table
    with the merge ``action`` for each row.
    """
    work_dir = work_folder(spark, work_dir, "upsert_store_profiles")
    table = KeyedTable(
        spark, f"{work_dir}/profiles", typed_ddl(PROFILE_FEED.fields), ["store"]
    )
    table.seed(get_current_profiles(read_table(spark, data_dir, PROFILES)))
    return upsert_changes(
        table, _get_latest_messages(spark, data_dir, PROFILE_FEED, ["store"])
    )


def _get_latest_messages(
    spark: SparkSession, data_dir: str, feed: Feed, keys: Sequence[str]
) -> DataFrame:
    messages = get_valid_messages(
        read_table(spark, data_dir, feed.capture), feed.fields
    )
    return latest_per_key(messages.dropna(subset=keys), keys, ["sent_at", "message_id"])
