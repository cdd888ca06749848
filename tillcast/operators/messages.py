"""Serialize and deserialize binary topic messages using the schema registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif

from tillcast.functions.wire import decode_values, encode_payload, extract_schema_id
from tillcast.sources.schema_registry import SchemaRegistry, subject_for_topic


def encode_messages(
    df: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    key: Column | None = None,
    subject: str | None = None,
) -> DataFrame:
    """Add ``message_key`` and a ``payload`` encoded with the topic's latest schema.

    Fields with no matching column are encoded as null. An empty key becomes null.
    """
    schema = registry.latest(subject or subject_for_topic(topic))
    input_columns = {name.lower() for name in df.columns}
    values = [
        col(name) if name in input_columns else lit(None) for name in schema.fields
    ]
    key_text = (lit(None) if key is None else key).cast("string")
    return df.withColumns(
        {
            "message_key": nullif(key_text, lit("")).cast("binary"),
            "payload": encode_payload(
                schema.id, (value.cast("string") for value in values)
            ),
        }
    )


def decode_messages(
    messages: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    subject: str | None = None,
) -> DataFrame:
    """Add ``schema_id``, ``status`` and the fields of the topic's latest schema as strings.

    Each message is decoded with its writer schema and mapped to the latest schema by field
    name. The status is ``ok`` on success. Otherwise it is ``empty``, ``bad_frame``,
    ``unknown_schema`` or ``bad_body``, and all fields are null.
    """
    versions = registry.versions(subject or subject_for_topic(topic))

    def case_by_schema_id(mapping: dict[int, int]) -> str:
        cases = " ".join(
            f"WHEN {schema_id} THEN {value}" for schema_id, value in mapping.items()
        )
        return f"CASE schema_id {cases} END"

    def field_index_sql(field: str) -> str:
        return case_by_schema_id(
            {v.id: v.fields.index(field) for v in versions if field in v.fields}
        )

    payload = col("payload")
    field_count = case_by_schema_id(
        {version.id: len(version.fields) for version in versions}
    )
    return (
        messages.withColumn("schema_id", extract_schema_id(payload))
        .withColumn("_values", decode_values(payload, expr(field_count)))
        .selectExpr(
            *messages.columns,
            "schema_id",
            f"""CASE WHEN payload IS NULL THEN 'empty'
                     WHEN schema_id IS NULL THEN 'bad_frame'
                     WHEN {field_count} IS NULL THEN 'unknown_schema'
                     WHEN _values IS NULL THEN 'bad_body'
                     ELSE 'ok' END AS status""",
            *(
                f"get(_values, {field_index_sql(field)}) AS {field}"
                for field in versions[-1].fields
            ),
        )
    )


def decode_as_feed(
    messages: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    subject: str | None = None,
) -> DataFrame:
    """Decode messages into string fields, with any status other than ``ok`` in ``error``."""
    return decode_messages(messages, registry, topic, subject).withColumn(
        "error", nullif("status", lit("ok"))
    )
