"""Materialize and serve each store's latest feature values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.featurestore.store import FeatureStore
from tillcast.featurestore.views import (
    ADJUSTED_CONVERSION,
    STORE_CONVERSION,
    build_daily_view,
    build_signal_view,
)
from tillcast.functions.times import timestamp_literal
from tillcast.schemas import REPORTS, REQUESTS, SIGNALS
from tillcast.sources.files import overwrite_table, work_folder
from tillcast.sources.tables import BatchTable, read_table, table_path


def materialize_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    ends: Sequence[str] = ("2024-01-01", "2024-07-01", "2024-12-15"),
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally materialize each store's latest report, with one run per end time.

    Each run processes only the interval since the previous run, even across restarts.
    """
    feature_store = FeatureStore(
        spark, work_folder(spark, work_dir, "materialize_latest")
    )
    view = build_daily_view(table_path(data_dir, REPORTS))
    feature_store.register(view)
    for end_time in ends:
        feature_store.materialize(view.name, end_time)
    return feature_store.latest(view.name).select(
        "store", "id", "event_timestamp", "date", "sales", "customers", "run"
    )


def feature_store_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    pushed_from: str = "2024-12-15",
    work_dir: str | None = None,
) -> DataFrame:
    """Register, materialize, look up, push and look up again, then tear down the feature store.

    Signals created before ``pushed_from`` seed the history table; the rest are pushed.
    Returns the feature values served for each request before and after the push.
    """
    work_dir = work_folder(spark, work_dir, "feature_store_cycle")
    signals = read_table(spark, data_dir, SIGNALS)
    should_push = col("created") >= timestamp_literal(pushed_from)
    history = BatchTable(spark, f"{work_dir}/signals", SIGNALS.schema).seed(
        signals.filter(~should_push)
    )

    feature_store = FeatureStore(spark, f"{work_dir}/feature_store")
    view = build_signal_view(history.path)
    feature_store.register(view, ADJUSTED_CONVERSION, STORE_CONVERSION)
    feature_names = [
        feature.name for feature in feature_store.catalog.resolve(STORE_CONVERSION.name)
    ]

    def lookup_features(
        requests: DataFrame, feature_refs: str | Sequence[str], suffix: str
    ) -> DataFrame:
        with_features = feature_store.lookup(
            requests, feature_refs, row_id="request_id"
        )
        return with_features.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in feature_names}
        )

    try:
        feature_store.materialize(view.name, datetime.max)
        before_push = lookup_features(
            read_table(spark, data_dir, REQUESTS), STORE_CONVERSION.features, "before"
        )
        feature_store.push(view.name, signals.filter(should_push))
        after_push = lookup_features(before_push, STORE_CONVERSION.name, "after")
        lookup_results = after_push.drop(
            "id", "event_timestamp", "val_to_add", "val_to_add_2"
        )
        return overwrite_table(lookup_results, f"{work_dir}/lookups")
    finally:
        feature_store.teardown()
