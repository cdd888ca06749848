"""Import existing topic schemas into the schema registry and evolve them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from tillcast.functions.wire import decode_values, extract_schema_id
from tillcast.ingest.wire import decode_topic
from tillcast.operators.lookup import lookup
from tillcast.schemas import (
    PROFILE_FIELDS,
    REPORT_FEED,
    REPORT_FIELDS,
    WEATHER_FIELDS,
    WIRE_MESSAGES,
    names,
)
from tillcast.sources.files import read_or_create_json, work_folder
from tillcast.sources.schema_registry import (
    SchemaRegistry,
    subject_for_topic,
    build_string_record_schema,
)
from tillcast.sources.tables import read_table, create_small_dataframe
from tillcast.sources.topics import Broker
from tillcast.streaming.subscriber import StreamOptions, Subscriber

# Schema id and fields used by the retail chain's producers, keyed by topic.
STANDARD_SCHEMAS = {
    "Record": (1, REPORT_FIELDS),
    "Store": (2, PROFILE_FIELDS),
    "Weather": (3, WEATHER_FIELDS),
    "Export": (9, REPORT_FIELDS),
}
UNFRAMED_SCHEMA_ID = -1

_CATALOG_SCHEMA = "schema_id bigint, subject string, field_count int"


def import_schemas(
    spark: SparkSession,
    registry_dir: str,
    schemas_file: str | None,
    ids_file: str | None,
) -> SchemaRegistry:
    """Import two JSON files into the registry: schemas keyed by name and ids keyed by subject.

    If either file is omitted, a default is created under ``registry_dir`` and used instead.
    """
    schemas = {
        name: build_string_record_schema(name, names(fields))
        for name, (_, fields) in STANDARD_SCHEMAS.items()
    }
    ids = {
        subject_for_topic(name): schema_id
        for name, (schema_id, _) in STANDARD_SCHEMAS.items()
    }

    def ensure_default_file(name: str, content: dict) -> str:
        read_or_create_json(
            spark, path := f"{registry_dir}/standard/{name}.json", lambda: content
        )
        return path

    files = (
        schemas_file or ensure_default_file("schemas", schemas),
        ids_file or ensure_default_file("ids", ids),
    )
    return SchemaRegistry(spark, registry_dir).import_files(*files)


def import_topic_schemas(
    spark: SparkSession,
    data_dir: str,
    *,
    schemas_file: str | None = None,
    ids_file: str | None = None,
    schemas: str | None = None,
) -> DataFrame:
    """Import schemas with their assigned ids and report their coverage of the captured topic.

    ``schemas`` is the registry directory, as passed to the publish and ingest jobs. Returns one
    row per schema id found in the registry or the messages, using -1 for unframed messages. An
    id shared by multiple subjects is reported under the first subject.
    """
    registry_dir = (
        schemas
        or Broker.in_folder(work_folder(spark, None, "import_topic_schemas")).schemas
    )
    entries = import_schemas(spark, registry_dir, schemas_file, ids_file).entries()
    rows_by_id = {
        entry.id: (entry.id, entry.subject, len(entry.fields))
        for entry in reversed(entries)
    }
    catalog = create_small_dataframe(spark, [*rows_by_id.values()], _CATALOG_SCHEMA)

    payload = col("payload")
    schema_id = coalesce(extract_schema_id(payload), lit(UNFRAMED_SCHEMA_ID))
    messages = read_table(spark, data_dir, WIRE_MESSAGES).withColumn(
        "schema_id", schema_id
    )
    decode_results = lookup(
        messages, catalog, ["schema_id"], spread_by="message_id"
    ).withColumn("is_readable", decode_values(payload, col("field_count")).isNotNull())
    coverage = decode_results.groupBy("schema_id").agg(
        count("*").alias("messages"),
        count_if("is_readable").alias("readable"),
        expr("min(if(is_readable, NULL, message_id))").alias("first_unreadable"),
    )
    return catalog.join(coverage, "schema_id", "full").fillna(
        {"messages": 0, "readable": 0}
    )


def evolve_topic_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = REPORT_FEED.topic,
    add: Sequence[str] = ("currency",),
    drop: Sequence[str] = (),
    work_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Register a schema version with fields added or dropped, then resume decoding with it.

    Each message is decoded with its writer schema and resolved to the new schema by field
    name, so added fields are null for older messages. Given the work directory of
    ``decode_wire_messages``, this appends to that job's table. A rerun registers no new
    version and processes messages received since the last run, regardless of their version.
    """
    work_dir = work_folder(spark, work_dir, "evolve_topic_schema")
    subscriber = Subscriber(spark, data_dir, work_dir, options)
    registry = subscriber.registry()
    registry.evolve(subject_for_topic(topic), add, drop)
    messages = subscriber.binary_reports(REPORT_FEED.named(topic))
    return decode_topic(messages, registry, topic, work_dir, subscriber.pace)
