"""Test helpers for building input tables and injecting job failures."""

import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tillcast.schemas import Table
from tillcast.settings import MAX_TASK_ROWS, MIN_TASK_ROWS
from tillcast.sources.tables import BatchTable
from tillcast.streaming.subscriber import StreamOptions

# Force small tables through the large-table code paths, in a time zone that observes DST.
CLUSTER_LIKE_CONF = {
    MIN_TASK_ROWS.key: 20,
    MAX_TASK_ROWS.key: 400,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "Europe/Berlin",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class PlannedStop(Exception):
    """Raised to simulate a crash at a point chosen by the test."""


def add_table_file(data_dir: Path, table: Table, rows: Sequence[Mapping]) -> str:
    """Append a Parquet file to a table and return ``data_dir``; missing values become null."""
    columns = (column.split() for column in table.schema.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Write then rename, so a running stream never sees a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{file_index:04}.parquet")
    return str(data_dir)


def get_micro_batch_options(job: Callable, batch_size: int) -> dict[str, object]:
    """Return the keyword arguments that limit a job's micro-batch size, if it accepts any."""
    limits = {"options": StreamOptions(batch_size), "batch_messages": batch_size}
    return {
        name: limits[name]
        for name in inspect.signature(job).parameters
        if name in limits
    }


def payload(values: Sequence[str | bytes | None], schema_id: int = 1) -> bytes:
    """Manually encode a topic message: magic byte, schema ID and nullable Avro strings."""
    buffer = bytearray(b"\x00" + schema_id.to_bytes(4, "big"))
    for value in values:
        if value is None:
            buffer.append(0)
            continue
        value_bytes = value.encode() if isinstance(value, str) else value
        buffer.append(2)
        zigzag_length = 2 * len(value_bytes)
        while zigzag_length > 127:
            buffer.append(zigzag_length % 128 + 128)
            zigzag_length //= 128
        buffer += bytes([zigzag_length]) + value_bytes
    return bytes(buffer)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_after_write(number: int) -> Iterator[None]:
    """Simulate one crash after ``number`` table writes, before the last write is recorded."""
    original_append = BatchTable.append
    written_batches = []

    def append_then_stop(table, *args, **kwargs):
        batch = original_append(table, *args, **kwargs)
        written_batches.append(batch)
        if len(written_batches) == number:
            raise PlannedStop(f"PlannedStop after writing to {table.path}")
        return batch

    with mock.patch.object(BatchTable, "append", append_then_stop):
        yield
