"""Tests for schema imports with explicit IDs, topic loading and schema evolution."""

import io
import json
from collections import defaultdict
from pathlib import Path

import pytest

from tests.comparison import run_sql
from tests.helpers import add_table_file, payload
from tests.test_wire import read_field
from tillcast.ingest.topic_schemas import (
    evolve_topic_schema,
    import_schemas,
    import_topic_schemas,
)
from tillcast.ingest.wire import decode_wire_messages
from tillcast.schemas import REPORT_FIELDS, WIRE_MESSAGES, names
from tillcast.sources.schema_registry import SchemaRegistry, build_string_record_schema
from tillcast.sources.topics import Broker

REPORT_VALUES = ["17", "3", "2025-04-02", "100", *[None] * 5]


def write_schema_files(
    folder: Path, **schemas: tuple[int, list[str]]
) -> tuple[str, str]:
    contents = {
        folder
        / "schemas.json": {
            name: build_string_record_schema(name, spec[1])
            for name, spec in schemas.items()
        },
        folder
        / "ids.json": {f"{name}-value": spec[0] for name, spec in schemas.items()},
    }
    for path, content in contents.items():
        path.write_text(json.dumps(content))
    return tuple(map(str, contents))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_schema_coverage_matches_reference_decoder(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    catalog = {1: ("Record-value", 9), 2: ("Store-value", 11), 3: ("Weather-value", 24)}
    catalog[9] = ("Export-value", 9)
    decoded = defaultdict(list)
    undecodable = defaultdict(list)
    for message in run_sql(data_dir, "FROM wire_messages").to_pylist():
        data = message["payload"] or b""
        schema_id = int.from_bytes(data[1:5]) if len(data) > 5 and data[0] == 0 else -1
        try:
            body = io.BytesIO(data[5:])
            decoded[schema_id].append(
                [read_field(body) for _ in range(catalog[schema_id][1])]
            )
        except (KeyError, ValueError):
            undecodable[schema_id].append(message["message_id"])

    assert sorted(import_topic_schemas(spark, data_dir).collect()) == [
        (
            schema_id,
            *catalog.get(schema_id, (None, None)),
            len(decoded[schema_id]) + len(undecodable[schema_id]),
            len(decoded[schema_id]),
            min(undecodable[schema_id], default=None),
        )
        for schema_id in sorted({*catalog, *undecodable})
    ]


def test_import_is_idempotent_and_rejects_conflicting_ids(spark, tmp_path, work_dir):
    files = write_schema_files(
        tmp_path, Note=(2**32 - 1, ["text"]), Memo=(5, ["text", "sender"])
    )
    entries = import_schemas(spark, work_dir, *files).entries()
    assert [entry.id for entry in entries] == [2**32 - 1, 5]
    assert import_schemas(spark, work_dir, *files).entries() == entries

    conflicting_files = write_schema_files(
        tmp_path, Fine=(6, ["text"]), Other=(5, ["sender", "text"])
    )
    with pytest.raises(ValueError, match="already stands for another schema"):
        import_schemas(spark, work_dir, *conflicting_files)
    assert SchemaRegistry(spark, work_dir).entries() == entries


def test_evolved_schema_decodes_old_and_new_messages(spark, tmp_path, work_dir):
    def send(message_id, values, schema_id):
        message = {"message_id": message_id, "payload": payload(values, schema_id)}
        return add_table_file(tmp_path, WIRE_MESSAGES, [message])

    evolve_options = {"add": ["currency"], "drop": ["dayofweek"], "work_dir": work_dir}
    decode_wire_messages(spark, send(1, REPORT_VALUES, 1), work_dir=work_dir)
    evolve_topic_schema(spark, send(2, REPORT_VALUES, 1), **evolve_options)
    decoded = evolve_topic_schema(
        spark, send(3, ["18", *REPORT_VALUES[2:], "EUR"], 4), **evolve_options
    )

    assert "dayofweek" not in decoded.columns
    assert sorted(
        decoded.select("message_id", "store", "sales", "currency").collect()
    ) == [
        (1, "17", "100", None),
        (2, "17", "100", None),
        (3, "18", "100", "EUR"),
    ]
    assert len(Broker.in_folder(work_dir).registry(spark).versions("Record-value")) == 2
