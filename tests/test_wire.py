"""Tests for binary messages: parity with a reference decoder, round trips and schema evolution."""

import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import left, lit

from tests.comparison import assert_same_rows, run_sql
from tests.helpers import add_table_file, payload, session_settings
from tillcast.ingest.sql import build_typed_rows_query
from tillcast.ingest.wire import decode_topic, decode_wire_messages, ingest_wire_records
from tillcast.operators.messages import decode_messages, encode_messages
from tillcast.schemas import REPORT_FIELDS, WIRE_MESSAGES
from tillcast.sources.schema_registry import build_string_record_schema
from tillcast.sources.tables import read_location
from tillcast.sources.topics import Broker, FolderTopic, KafkaTopic


def open_registry(spark, folder):
    return Broker.in_folder(folder).registry(spark)


def read_field(body: io.BytesIO) -> str | None:
    (union_branch,) = body.read(1)
    if union_branch == 0:
        return None
    zigzag_length = 0
    for shift in range(0, 70, 7):
        (byte,) = body.read(1)
        zigzag_length |= (byte & 127) << shift
        if byte < 128:
            break
    text = body.read(min(zigzag_length // 2, 2**40))
    if (
        union_branch != 2
        or byte > 127
        or zigzag_length % 2
        or len(text) < zigzag_length // 2
    ):
        raise ValueError("not a text field")
    return text.decode()


def read_message(message: dict) -> tuple:
    key, data, values = message["message_key"], message["payload"], [None] * 9
    try:
        key = key and key.decode() or (None if key is None else "")
    except ValueError:
        key = None
    if data is None:
        status = "empty"
    elif len(data) < 6 or data[0] != 0:
        status = "bad_frame"
    elif int.from_bytes(data[1:5], "big") != 1:
        status = "unknown_schema"
    else:
        body = io.BytesIO(data[5:])
        try:
            status, values = "ok", [read_field(body) for _ in values]
        except ValueError:
            status = "bad_body"
    return (message["message_id"], key, status, *values)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_decoding_matches_reference_decoder(spark, request, work_dir, folder):
    data_dir = request.getfixturevalue(folder)
    messages = run_sql(data_dir, "FROM wire_messages ORDER BY message_id").to_pylist()
    expected = list(map(read_message, messages))

    decoded = decode_wire_messages(spark, data_dir, work_dir=work_dir)

    assert sorted(map(tuple, decoded.collect())) == expected
    quarantined = (
        read_location(spark, f"{work_dir}/quarantine").orderBy("message_id").collect()
    )
    assert [row.payload for row in quarantined] == [
        message["payload"] for message, row in zip(messages, expected) if row[2] != "ok"
    ]


def test_decoding_corrupted_payloads_matches_reference_decoder(spark, tmp_path):
    # Both the messages and their corruption are synthetic.
    rng = random.Random(3)
    texts = [
        None,
        "",
        "\0",
        "\2\0",
        "17",
        "2025-04-02",
        "a\nb",
        "é",
        "x" * 63,
        "x" * 64,
    ]
    messages = []
    for message_id in range(3000):
        data = bytearray(
            payload(rng.choices(texts, [6] * 7 + [1] * 3, k=rng.randint(8, 11)))
        )
        for _ in range(rng.choice([0, 0, 1, 2])):
            data[rng.randrange(len(data))] = rng.choice(
                [0, 1, 2, 4, 0x7E, 0x80, 0xC3, 0xFF]
            )
        length = rng.randrange(len(data)) if message_id % 9 == 0 else len(data)
        messages.append(
            {
                "message_id": message_id,
                "message_key": None,
                "payload": bytes(data[:length]),
            }
        )

    decoded = decode_wire_messages(
        spark, add_table_file(tmp_path, WIRE_MESSAGES, messages)
    )

    assert sorted(map(tuple, decoded.collect())) == list(map(read_message, messages))


def test_ingest_loads_decoded_reports_and_quarantines_undecodable_messages(
    spark, awkward_dir, work_dir
):
    decoded = decode_wire_messages(spark, awkward_dir).toArrow()
    expected_sql = (
        f"FROM {build_typed_rows_query('decoded', REPORT_FIELDS, 'message_id')}"
    )
    undecodable_sql = "FROM wire_messages SEMI JOIN (FROM decoded WHERE status != 'ok') USING (message_id)"

    loaded = ingest_wire_records(spark, awkward_dir, work_dir=work_dir)

    assert_same_rows(loaded, run_sql(awkward_dir, expected_sql, decoded=decoded))
    quarantined = read_location(spark, f"{work_dir}/undecodable/record")
    assert_same_rows(
        quarantined, run_sql(awkward_dir, undecodable_sql, decoded=decoded)
    )


def test_encoding_produces_expected_bytes_and_round_trips(spark, work_dir):
    registry = open_registry(spark, work_dir)
    schema = registry.register(
        "Note-value", build_string_record_schema("Note", ["text", "unsent"])
    )
    texts = [None, "", "\0", "é😀", *("x" * n for n in (63, 64, 8191, 8192, 2**20))]
    df = spark.createDataFrame([(text,) for text in texts], "text string")

    messages = encode_messages(df, registry, "Note", key=left("text", lit(1)))

    assert [row.payload for row in messages.collect()] == [
        payload([text, None], schema.id) for text in texts
    ]
    assert [row.message_key for row in messages.take(4)] == [
        None,
        None,
        b"\0",
        "é".encode(),
    ]
    decoded = decode_messages(messages.select("payload"), registry, "Note")
    assert [row.text for row in decoded.collect()] == texts


def test_consumer_resumes_after_schema_evolution(spark, tmp_path, work_dir):
    def send(message_id, values, schema_id):
        message = {"message_id": message_id, "payload": payload(values, schema_id)}
        add_table_file(tmp_path, WIRE_MESSAGES, [message])

    def consume():
        topic = FolderTopic(spark, str(tmp_path / "wire_messages.parquet"))
        return decode_topic(
            topic.stream(), open_registry(spark, work_dir), "Record", work_dir
        )

    send(1, ["17", "3", "2025-04-02", "100", *[None] * 5], schema_id=1)
    assert consume().first().dayofweek == "3"
    evolved_schema = open_registry(spark, work_dir).evolve(
        "Record-value", ["currency"], ["dayofweek"]
    )
    send(2, ["17", "2025-04-03", "200", *[None] * 5, "EUR"], evolved_schema.id)
    send(3, ["18", "5", "2025-04-04", "300", *[None] * 5], schema_id=1)

    decoded = consume().orderBy("message_id")

    assert "dayofweek" not in decoded.columns
    assert decoded.select(
        "schema_id", "store", "date", "sales", "currency"
    ).collect() == [
        (1, "17", "2025-04-02", "100", None),
        (4, "17", "2025-04-03", "200", "EUR"),
        (1, "18", "2025-04-04", "300", None),
    ]


def test_registry_preserves_ids_and_rejects_unsupported_schemas(spark, work_dir):
    open_registry(spark, work_dir)
    registry = open_registry(spark, work_dir)

    subjects = ["Record-value", "Store-value", "Weather-value"]
    assert [registry.latest(subject).id for subject in subjects] == [1, 2, 3]
    with pytest.raises(LookupError, match="Other-value"):
        registry.latest("Other-value")
    numeric_schema = {"type": "record", "fields": [{"name": "n", "type": "int"}]}
    with pytest.raises(ValueError, match="optional text"):
        registry.register("Other-value", numeric_schema)
    with pytest.raises(ValueError, match="repeats"):
        registry.register(
            "Other-value", build_string_record_schema("Other", ["store", "Store"])
        )


def test_folder_topic_assigns_unique_ids_and_partitions_by_key(spark, work_dir):
    topic = FolderTopic(spark, work_dir, segment_messages=7)
    messages = spark.range(0, 60, 1, 3).selectExpr(
        "binary(string(id % 5)) AS message_key", "binary(string(id)) AS payload"
    )

    topic.publish(messages)
    topic.publish(messages)

    stored = topic.read()
    assert stored.select("message_id").distinct().count() == 120
    assert stored.select("message_key", "topic_partition").distinct().count() == 5
    assert (
        max(size for _, size in stored.groupBy("_metadata.file_path").count().collect())
        == 7
    )


def test_kafka_message_ids_are_unique_across_partitions(spark):
    sent_at = datetime(2025, 4, 1, 0, 0, 0, 7, UTC)
    records = spark.createDataFrame(
        [
            (None, b"a", 0, 5, sent_at),
            (b"k", b"b", 1, 5, sent_at),
            (None, b"c", 0, 6, sent_at),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )

    messages = KafkaTopic.as_messages(records)

    assert messages.dtypes == spark.createDataFrame([], WIRE_MESSAGES.schema).dtypes
    first, second, third = (row.message_id for row in messages.collect())
    assert first < second < third
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert KafkaTopic.as_messages(records).first().sent_at == sent_at.replace(
            tzinfo=None
        )
