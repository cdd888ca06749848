"""Batch scoring with a saved calendar model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillcast.featurestore.definitions import FeatureCatalog
from tillcast.featurestore.retrieval import get_features_as_of
from tillcast.featurestore.views import build_arrival_view
from tillcast.functions.calendar import CALENDAR_INPUTS, calendar_columns
from tillcast.models.boosting import BoostingSettings, SalesModel, TrainingSet
from tillcast.models.examples import calendar_examples, with_split
from tillcast.models.registry import ModelRegistry
from tillcast.schemas import REPORTS, REQUESTS
from tillcast.sources.files import overwrite_table, work_folder
from tillcast.sources.tables import read_table, table_path


def load_or_train_calendar_model(
    spark: SparkSession, data_dir: str, registry_dir: str, version: str
) -> SalesModel:
    """Load a model version, first training it on all examples if it is not in the registry."""
    registry = ModelRegistry(spark, registry_dir)
    if not registry.has(version):
        examples = with_split(calendar_examples(spark, data_dir), test_share=0)
        settings = BoostingSettings()
        model = TrainingSet(examples, CALENDAR_INPUTS).fit(settings)
        registry.release(version, model, settings, rmspe=None)
    return registry.load(version)


def score_dates(model: SalesModel, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` for each row's date, or null if the date is null."""
    scored = model.transform(df.withColumns(calendar_columns()))
    prediction = when(col("date").isNotNull(), col("prediction"))
    return scored.select(*df.columns, prediction.alias("prediction"))


def batch_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: str = "2025-01-01",
    model_version: str = "calendar",
    work_dir: str | None = None,
) -> DataFrame:
    """Write sales predictions for the requested reports that are available as of ``run_time``.

    The model is loaded by version, and trained first only if that version was never saved. A
    request whose report is unavailable or has a null date is kept with ``scored`` set to false.
    """
    work_dir = work_folder(spark, work_dir, "batch_score_requests")
    model = load_or_train_calendar_model(spark, data_dir, work_dir, model_version)
    catalog = FeatureCatalog([build_arrival_view(table_path(data_dir, REPORTS))])
    requests = read_table(spark, data_dir, REQUESTS).select("request_id", "id")
    with_dates = get_features_as_of(
        catalog, requests, ["arrivals:date"], run_time, row_id="request_id"
    )
    scores = score_dates(model, with_dates).selectExpr(
        "request_id", "id", "date IS NOT NULL AS scored", "date", "prediction"
    )
    return overwrite_table(scores, f"{work_dir}/predictions")
