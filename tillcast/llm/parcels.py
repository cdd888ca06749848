"""Shuffle many small records as few rows by packing them into one packet per target partition."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import from_binary, mix64, find_run_offsets, to_binary

PACKET_SCHEMA = "task int, records binary"

_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("length", "<u4")])


def pack_records(
    records: np.ndarray, hashes: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Partition records by the upper 32 bits of their hash, one packet per non-empty partition."""
    keys = np.sort(
        ((hashes >> 32) % n_partitions).view(np.int64) << 32 | np.arange(len(records))
    )
    bounds = find_run_offsets(keys >> 32)
    packets = to_binary(records.take(keys & 0xFFFFFFFF), bounds)
    return pa.record_batch(
        {"task": (keys[bounds[:-1]] >> 32).astype(np.int32), "records": packets}
    )


def shuffle_packets(packets: DataFrame, n_partitions: int) -> DataFrame:
    return packets.repartitionById(n_partitions, "task").select("records")


def unpack_records(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """Unpack all packets in a partition into a single array of records."""
    arrays = (from_binary(batch["records"], dtype)[0] for batch in batches)
    return np.concatenate([np.empty(0, dtype), *arrays])


def pack_spans(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Pack byte spans into packets, hash-partitioned by document id."""
    records = np.rec.fromarrays([doc_ids, starts, lengths], _SPAN_DTYPE)
    return pack_records(records, mix64(doc_ids.astype(np.uint64)), n_partitions)


def unpack_spans(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document ids, start offsets and lengths of the spans in a partition."""
    records = unpack_records(batches, _SPAN_DTYPE)
    return (
        records["doc_id"],
        records["start"].astype(np.int64),
        records["length"].astype(np.int64),
    )
