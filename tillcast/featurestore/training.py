"""Entity DataFrames and typed features for model training."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.features.tables import build_wide_feature_table, read_wide_features
from tillcast.featurestore.definitions import FeatureCatalog
from tillcast.featurestore.retrieval import get_historical_features
from tillcast.featurestore.views import build_report_view
from tillcast.functions.calendar import CALENDAR_INPUTS, calendar_columns
from tillcast.functions.times import timestamp_literal
from tillcast.schemas import ARCHIVE, REPORTS
from tillcast.sources.files import overwrite_table, work_folder
from tillcast.sources.tables import read_table

# The sales model's input features and target.
MODEL_FEATURES = tuple(f"reports:{name}" for name in (*CALENDAR_INPUTS, "sales"))


def write_feature_columns(
    spark: SparkSession, data_dir: str, features: Sequence[str], output_path: str
) -> None:
    """Write the selected wide table columns. Calendar features need no historical data."""
    calendar_features = calendar_columns()
    if set(features) <= {*calendar_features, "sales"}:
        df = read_table(spark, data_dir, REPORTS).withColumns(calendar_features)
    else:
        df = read_wide_features(spark, data_dir)
    overwrite_table(df.select("id", "event_timestamp", *features), output_path)


def get_training_data(
    spark: SparkSession, feature_table: str, features: Sequence[str]
) -> DataFrame:
    """Return point-in-time features and sales for every report in a feature table.

    The view has one row per report, so no join is needed. Sales are read as integers to
    avoid precision loss from the view's 32-bit float type.
    """
    view = build_report_view(feature_table, features)
    return replace(view, fields={**view.fields, "sales": "int"}).read(spark)


def retrieve_training_data(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = MODEL_FEATURES,
    feature_table: str | None = None,
    preview_rows: int = 5,
) -> DataFrame:
    """Retrieve point-in-time features for each entity in the feature table and show a preview.

    ``features`` contains ``view:feature`` references. If ``feature_table`` is omitted, the
    required columns are first built from ``data_dir``.
    """
    feature_path = work_folder(spark, feature_table, "training_features")
    feature_names = [
        feature.name
        for feature in FeatureCatalog([build_report_view(feature_path)]).resolve(
            features
        )
    ]
    if feature_table is None:
        write_feature_columns(spark, data_dir, feature_names, feature_path)

    view = build_report_view(feature_path, feature_names)
    feature_df = view.read(spark)
    if preview_rows:
        feature_df.show(preview_rows)
    # Repartition by the join key alone so that distinct() and the join share one shuffle.
    entity_df = (
        feature_df.select(view.key, view.time_field).repartition(view.key).distinct()
    )
    return get_historical_features(
        FeatureCatalog([view]), entity_df, features, row_id=view.key
    )


def typed_feature_view(
    spark: SparkSession, data_dir: str, *, feature_table: str | None = None
) -> DataFrame:
    """Validate the wide feature table against its view and cast to the declared types.

    If ``feature_table`` is omitted, the table is first built from ``data_dir``.
    """
    if feature_table is None:
        feature_table = work_folder(spark, None, "wide_features")
        build_wide_feature_table(spark, data_dir, target=feature_table)
    return build_report_view(feature_table).read(spark)


def entities_before_cutoff(
    spark: SparkSession, data_dir: str, *, cutoff: str = "2024-12-01"
) -> DataFrame:
    """Return distinct (id, arrival time) pairs for reports that arrived before ``cutoff``.

    Includes both live and archived reports. The cutoff keeps the training set reproducible
    as more data is loaded.
    """
    reports_df = read_table(spark, data_dir, REPORTS).union(
        read_table(spark, data_dir, ARCHIVE)
    )
    before_cutoff_df = reports_df.filter(
        col("event_timestamp") < timestamp_literal(cutoff)
    )
    return before_cutoff_df.select("id", "event_timestamp").distinct()
