"""Merge, publish, load and write CSV exports."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    transform,
)

from tillcast.functions.csv_text import join_line
from tillcast.operators.messages import encode_messages
from tillcast.operators.validation import (
    all_fields_valid,
    field_errors,
    cast_valid_rows,
)
from tillcast.schemas import (
    PROFILE_FEED,
    REPORT_FEED,
    REPORT_FIELDS,
    REPORT_FILES,
    WEATHER_FIELDS,
    WEATHER_FILES,
    Feed,
    Field,
    names,
    typed_ddl,
)
from tillcast.sources.csv_folder import (
    ensure_unpacked_folder,
    parse_column_list,
    list_files,
    read_csv_files,
    write_csv,
)
from tillcast.sources.files import (
    read_or_create_json,
    materialize,
    overwrite_table,
    work_folder,
)
from tillcast.sources.ledger import FileWriteAheadLog
from tillcast.sources.schema_registry import subject_for_topic
from tillcast.sources.tables import BatchTable, read_table
from tillcast.sources.topics import Broker

log = logging.getLogger(__name__)

# State code for each weather file. Bremen and Lower Saxony share one code in the store data.
STATE_BY_FILE = {
    "BadenWuerttemberg.csv": "BW",
    "Bayern.csv": "BY",
    "Berlin.csv": "BE",
    "Bremen.csv": "HB,NI",
    "Hamburg.csv": "HH",
    "Hessen.csv": "HE",
    "Niedersachsen.csv": "HB,NI",
    "NordrheinWestfalen.csv": "NW",
    "RheinlandPfalz.csv": "RP",
    "Saarland.csv": "SL",
    "Sachsen.csv": "SN",
    "SachsenAnhalt.csv": "ST",
    "SchleswigHolstein.csv": "SH",
    "Thueringen.csv": "TH",
}
# Weather files for states that are intentionally excluded.
SKIPPED_FILES = ("Brandenburg.csv", "MecklenburgVorpommern.csv")

_QUARANTINE_SCHEMA = "file_name string, line string, problem string"


def merge_weather_folder(
    spark: SparkSession, folder: str, target: str, quarantine_path: str
) -> DataFrame:
    """Overwrite ``target`` with the rows of all state files, adding each file's state code."""
    is_known = col("file_name").isin(*STATE_BY_FILE, *SKIPPED_FILES)
    unknown_files = list_files(spark, folder).filter(
        col("file_name").endswith(".csv") & ~is_known
    )
    for row in unknown_files.toLocalIterator():
        log.warning("Ignoring %s: no state has that name", row.file_name)

    lines = materialize(weather_lines(spark, folder, list(STATE_BY_FILE)))
    merged = lines.filter("problem IS NULL").select(*names(WEATHER_FIELDS))
    _quarantine_lines(lines, quarantine_path)
    write_csv(merged, target)
    return merged


def weather_lines(spark: SparkSession, folder: str, files: Sequence[str]) -> DataFrame:
    """Read the files that map to a state, adding its code and converting empty fields to null."""
    columns = [name for name in names(WEATHER_FIELDS) if name != "state"]
    lines = read_csv_files(spark, folder, sorted(STATE_BY_FILE.keys() & files), columns)
    state_map = map_from_arrays(
        lit(list(STATE_BY_FILE)), lit(list(STATE_BY_FILE.values()))
    )
    empty_to_null = {name: expr(f"nullif({name}, '')") for name in columns}
    return lines.withColumns(empty_to_null | {"state": state_map[col("file_name")]})


def publish_new_files(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    feed: Feed,
    work_dir: str,
    reader: Callable[[SparkSession, str, Sequence[str]], DataFrame] | None = None,
) -> None:
    """Publish rows from files not yet published by a run with the same work directory.

    A rerun first completes any interrupted delivery. ``reader`` returns the lines of the given
    files; the default reader uses the fields of the topic's latest schema.
    """
    registry = broker.registry(spark)
    topic = broker.topic(spark, feed.topic)
    fields = registry.latest(feed.subject or subject_for_topic(feed.topic)).fields
    reader = reader or partial(read_csv_files, columns=fields)
    quarantine = BatchTable(
        spark, f"{work_dir}/quarantine/files", _QUARANTINE_SCHEMA
    ).create()
    producer_id = read_or_create_json(
        spark, f"{work_dir}/published/sender.json", lambda: uuid.uuid4().hex
    )
    wal = FileWriteAheadLog(spark, f"{work_dir}/published")
    for batch_id, files in wal.pending(list_files(spark, folder)):
        lines = materialize(reader(spark, folder, files))
        quarantine.append(lines.filter("problem IS NOT NULL"), batch_id)
        valid_rows = lines.filter("problem IS NULL")
        messages = encode_messages(
            valid_rows, registry, feed.topic, subject=feed.subject
        )
        topic.publish(messages, delivery=f"{producer_id}-{batch_id}")


def publish_folder(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    topic: str,
    quarantine_path: str,
    key: Column | None = None,
) -> DataFrame:
    """Publish each row of a folder's CSV files to the given topic and return the messages.

    Values are published as is and validated only at load time. ``key`` is an expression
    over the fields that computes the message key.
    """
    registry = broker.registry(spark)
    lines = read_csv_files(
        spark, folder, None, registry.latest(subject_for_topic(topic)).fields
    )
    encoded = encode_messages(lines.filter("problem IS NULL"), registry, topic, key)
    messages = materialize(encoded.select("file_name", "message_key", "payload"))
    _quarantine_lines(lines, quarantine_path)
    broker.topic(spark, topic).publish(messages)
    return messages


def load_folder(
    spark: SparkSession, folder: str, fields: Sequence[Field], work_dir: str
) -> DataFrame:
    """Append valid rows from files not yet loaded to a typed table and return the table.

    Each load records its files in a write-ahead log, then writes them as one batch. A rerun
    completes any interrupted load and starts a new one only for files not in the log.
    """
    schema = f"file_name string, {typed_ddl(fields)}"
    table = BatchTable(spark, f"{work_dir}/table", schema).create()
    quarantine = BatchTable(
        spark, f"{work_dir}/quarantine", _QUARANTINE_SCHEMA
    ).create()
    errors = transform(
        field_errors(fields), lambda e: concat_ws(" ", e["reason"], e["field"])
    )
    wal = FileWriteAheadLog(spark, f"{table.path}/_loads")
    for batch_id, files in wal.pending(list_files(spark, folder)):
        lines = read_csv_files(spark, folder, files, names(fields))
        rejected = lines.filter(col("problem").isNotNull() | ~all_fields_valid(fields))
        reject_reason = coalesce("problem", array_join(errors, ", "))
        quarantine.append(rejected.withColumn("problem", reject_reason), batch_id)
        table.append(cast_valid_rows(lines.filter("problem IS NULL"), fields), batch_id)
    return table.read()


def merge_weather_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge per-state weather files into one CSV dataset, deriving states from file names.

    ``folder`` defaults to the files captured in the data directory.
    """
    work_dir = work_folder(spark, work_dir, "merge_weather_files")
    folder = folder or ensure_unpacked_folder(spark, data_dir, WEATHER_FILES, work_dir)
    return merge_weather_folder(
        spark, folder, f"{work_dir}/merged", f"{work_dir}/quarantine"
    )


def publish_record_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    topic: str = REPORT_FEED.topic,
    key: str | None = None,
    broker: Broker | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish every row of the CSV exports to a topic, encoded with its registered schema.

    ``folder`` defaults to the report files captured in the data directory. ``key`` is a SQL
    expression for the message key, such as ``store``. Without a ``broker``, topics are stored
    in the work directory. Returns the published messages.
    """
    work_dir = work_folder(spark, work_dir, "publish_record_files")
    messages = publish_folder(
        spark,
        folder or ensure_unpacked_folder(spark, data_dir, REPORT_FILES, work_dir),
        broker or Broker.in_folder(work_dir),
        topic,
        f"{work_dir}/quarantine",
        expr(key) if key else None,
    )
    return messages.select(
        "file_name",
        lit(topic).alias("topic"),
        col("message_key").cast("string"),
        F.hex("payload").alias("payload_hex"),
    )


def load_record_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Bulk-load report CSV exports into a typed table, loading each file exactly once.

    ``folder`` defaults to the files captured in the data directory.
    """
    work_dir = work_folder(spark, work_dir, "load_record_files")
    folder = folder or ensure_unpacked_folder(spark, data_dir, REPORT_FILES, work_dir)
    return load_folder(spark, folder, REPORT_FIELDS, work_dir)


def encode_store_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write readable store messages as CSV for bulk loading and return each message's line.

    Values are not validated. Nothing is written if there are no readable messages.
    """
    columns = parse_column_list(columns or names(PROFILE_FEED.fields))
    messages = read_table(spark, data_dir, PROFILE_FEED.capture).filter("error IS NULL")
    if not messages.isEmpty():
        write_csv(messages, work_folder(spark, target, "store_csv"), columns)
    return messages.select("message_id", join_line(columns).alias("csv_line"))


def _quarantine_lines(lines: DataFrame, quarantine_path: str) -> None:
    malformed = lines.filter("problem IS NOT NULL").select(
        "file_name", "line", "problem"
    )
    overwrite_table(malformed, quarantine_path)
