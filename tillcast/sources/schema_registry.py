"""A registry of versioned Avro schemas for topics, backed by a directory of JSON files."""

import threading
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from tillcast.schemas import FEEDS, names
from tillcast.sources.files import read_json, read_json_folder, write_json

_NULLABLE_STRING = ["null", "string"]

# Topics that are consumed concurrently register their schemas from multiple threads.
_registry_lock = threading.Lock()


@dataclass(frozen=True)
class SchemaVersion:
    id: int
    subject: str
    version: int
    schema: dict

    @property
    def fields(self) -> list[str]:
        """The field names in serialization order, lowercased like all column names."""
        return [field["name"].lower() for field in self.schema["fields"]]


def subject_for_topic(topic: str) -> str:
    return f"{topic}-value"


def build_string_record_schema(name: str, fields: Iterable[str]) -> dict:
    """The Avro schema of a record whose fields are all optional text."""
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field, "type": _NULLABLE_STRING, "default": None}
            for field in fields
        ],
    }


class SchemaRegistry:
    """Assigns the schema IDs embedded in messages and tracks the versions of each subject.

    Only records of nullable strings are accepted, which makes all versions compatible:
    readers resolve fields by name and get null for any missing from the writer schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def register(
        self, subject: str, schema: dict, schema_id: int | None = None
    ) -> SchemaVersion:
        """Register a schema as the subject's next version, using the given or next available ID.

        Registration is idempotent. An ID is never assigned to two different schemas.
        """
        with _registry_lock:
            entries = self.entries()
            entry = _find_or_create_version(entries, subject, schema, schema_id)
            if entry not in entries:
                path = f"{self._folder}/{len(entries) + 1:08}.json"
                write_json(self._spark, path, asdict(entry))
        return entry

    def import_files(self, schemas_file: str, ids_file: str) -> "SchemaRegistry":
        """Import schemas (keyed by topic name) and their IDs (keyed by subject) from JSON files.

        Nothing is written unless every schema passes validation.
        """
        schemas, ids = (
            read_json(self._spark, path) for path in (schemas_file, ids_file)
        )
        schemas_by_subject = {
            subject_for_topic(name): schema for name, schema in schemas.items()
        }
        if unmatched_subjects := sorted(schemas_by_subject.keys() ^ ids.keys()):
            raise ValueError(
                f"Only one of the two files has {', '.join(unmatched_subjects)}"
            )
        entries = self.entries()
        for subject, schema in schemas_by_subject.items():
            entries.append(
                _find_or_create_version(entries, subject, schema, ids[subject])
            )
        for subject, schema in schemas_by_subject.items():
            self.register(subject, schema, ids[subject])
        return self

    def evolve(
        self, subject: str, add: Sequence[str] = (), drop: Sequence[str] = ()
    ) -> SchemaVersion:
        """Register a version of the subject's latest schema with fields appended or dropped."""
        latest = self.latest(subject)
        fields = dict.fromkeys(
            name for name in (*latest.fields, *add) if name not in drop
        )
        return self.register(
            subject, build_string_record_schema(latest.schema["name"], fields)
        )

    def register_feeds(self) -> "SchemaRegistry":
        """Register the report, store and weather schemas, skipping existing subjects."""
        existing_subjects = {entry.subject for entry in self.entries()}
        for feed in FEEDS:
            if subject_for_topic(feed.topic) not in existing_subjects:
                self.register(
                    subject_for_topic(feed.topic),
                    build_string_record_schema(feed.topic, names(feed.fields)),
                )
        return self

    def versions(self, subject: str) -> list[SchemaVersion]:
        versions = [entry for entry in self.entries() if entry.subject == subject]
        if not versions:
            raise LookupError(f"No schema is registered under subject {subject!r}")
        return versions

    def latest(self, subject: str) -> SchemaVersion:
        return self.versions(subject)[-1]

    def entries(self) -> list[SchemaVersion]:
        """Return all versions of all subjects, oldest first."""
        return [
            SchemaVersion(**entry)
            for entry in read_json_folder(self._spark, self._folder)
        ]


def _find_or_create_version(
    entries: Sequence[SchemaVersion], subject: str, schema: dict, schema_id: int | None
) -> SchemaVersion:
    """Return the subject's matching schema version, or build a new one.

    Schemas are compared by their ordered field names, since readers depend on nothing else.
    """
    versions = [entry for entry in entries if entry.subject == subject]
    next_id = max((entry.id for entry in entries), default=0) + 1
    candidate_id = next_id if schema_id is None else schema_id
    candidate = SchemaVersion(candidate_id, subject, len(versions) + 1, schema)
    _validate_unique_fields(candidate)
    if any(
        entry.id == candidate.id and entry.fields != candidate.fields
        for entry in entries
    ):
        raise ValueError(f"Id {candidate.id} already stands for another schema")
    matches = (entry for entry in versions if entry.fields == candidate.fields)
    return next(
        (entry for entry in matches if schema_id in (None, entry.id)), candidate
    )


def _validate_unique_fields(entry: SchemaVersion) -> None:
    if not 0 <= entry.id < 2**32:
        raise ValueError(
            f"The id of {entry.subject} must fit four bytes, unlike {entry.id}"
        )
    if entry.schema.get("type") != "record" or not entry.schema.get("fields"):
        raise ValueError(f"The schema of {entry.subject} must be a record with fields")
    for field in entry.schema["fields"]:
        if field["type"] != _NULLABLE_STRING or not field["name"].isidentifier():
            raise ValueError(
                f"Field {field['name']!r} must be optional text with a plain name"
            )
    if len(set(entry.fields)) < len(entry.fields):
        raise ValueError(f"The schema of {entry.subject} repeats a field name")
