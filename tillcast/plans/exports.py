"""End-to-end pipeline from CSV report exports to a registered model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.functions.calendar import CALENDAR_INPUTS
from tillcast.ingest.csv_files import publish_new_files
from tillcast.ingest.topic_schemas import import_schemas
from tillcast.models import metrics
from tillcast.models.boosting import BoostingSettings, TrainingSet
from tillcast.models.examples import retrieved_examples, with_split
from tillcast.models.registry import ModelRegistry
from tillcast.plans.scheduled import ScheduledRun, TableNames
from tillcast.schemas import REPORT_FEED, REPORT_FILES, REPORTS
from tillcast.sources.csv_folder import ensure_unpacked_folder
from tillcast.sources.files import work_folder
from tillcast.sources.tables import read_location
from tillcast.sources.topics import Broker
from tillcast.streaming.subscriber import StreamOptions


def retrain_from_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    topic: str = REPORT_FEED.topic,
    subject: str | None = None,
    schemas_file: str | None = None,
    ids_file: str | None = None,
    tables: TableNames = TableNames(),
    experiment: str = "exports",
    model_version: str = "0001",
    settings: BoostingSettings = BoostingSettings(),
    broker: Broker | None = None,
    work_dir: str | None = None,
    batch_messages: int | None = None,
) -> DataFrame:
    """Publish and ingest new exports, rebuild the features, and train and register a model.

    Each stage resumes from any previous run in the same work directory. Once a version is
    registered these stages are skipped, so use a new ``model_version`` for later exports.
    Returns every example scored by the model reloaded from the registry.
    """
    work_dir = work_folder(spark, work_dir, "retrain_from_exports")
    run = ScheduledRun(spark, data_dir, work_dir, tables)
    registry = ModelRegistry(spark, work_dir, experiment)
    if not registry.has(model_version):
        folder = folder or ensure_unpacked_folder(
            spark, data_dir, REPORT_FILES, work_dir
        )
        broker = broker or Broker.in_folder(work_dir)
        feed = REPORT_FEED.named(topic, subject)
        import_schemas(spark, broker.schemas, schemas_file, ids_file)
        publish_new_files(spark, folder, broker, feed, work_dir)
        run.ingest(StreamOptions(batch_messages, broker=broker), {REPORTS: feed})
        run.build_features()
        examples = with_split(retrieved_examples(spark, data_dir, run.feature_table))
        training_set = TrainingSet(examples, CALENDAR_INPUTS)
        model = training_set.fit(settings)
        registry.release(
            model_version, model, settings, training_set.test_errors(model).rmspe
        )

    model_run = registry.run(model_version)
    metrics.print_rmspe(model_run.rmspe)
    features_df = with_split(
        read_location(spark, run.feature_table).dropna(subset=["date", "sales"])
    )
    return (
        registry.load(model_version)
        .transform(features_df)
        .select(
            *("store", "date", "sales", "storetype", "prevhalfyear", "weather_maxtemp"),
            (col("id") > run.last_initial_id).alias("from_export"),
            "split",
            "prediction",
            lit(model_run.experiment).alias("experiment"),
            metrics.constant(model_run.rmspe).alias("rmspe"),
        )
    )
