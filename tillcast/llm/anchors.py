"""Find candidate duplicate spans in a corpus, so that only those spans need to be indexed.

A window is a fixed-length byte string, and its anchor (minimizer) is the minimum hash over
its substrings of about half that length. Identical windows share an anchor, as do runs of
about a dozen consecutive windows. A run whose anchor occurs in no other document cannot
contain a cross-document duplicate. Hash collisions only add false positives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    rebatch_by_size,
    from_binary,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    to_lists,
)
from tillcast.llm.corpus import estimate_num_partitions
from tillcast.llm.parcels import (
    PACKET_SCHEMA,
    shuffle_packets,
    pack_records,
    pack_spans,
    unpack_records,
    unpack_spans,
)

MAX_RUN_LENGTH = 32

_RUN_DTYPE = np.dtype(
    [("tag", "<u4"), ("doc_id", "<i8"), ("start", "<u4"), ("windows", "u1")]
)
_KNOWN_SHARED_TAG = 0
_BATCH_BYTES = 8 << 20
_WINDOWS_PER_BATCH = 1 << 15


def find_shared_runs(
    texts_df: DataFrame, window_size: int, total_bytes: int
) -> DataFrame:
    """Return the ``starts`` and ``windows`` of the shared runs of each document that has any."""
    runs_per_byte = 2 / (window_size - _anchor_bytes(window_size) + 2)
    num_partitions = estimate_num_partitions(
        texts_df.sparkSession,
        math.ceil(total_bytes * runs_per_byte * _RUN_DTYPE.itemsize),
    )

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            yield _partition_runs_by_anchor(batch, window_size, num_partitions)

    def keep_shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _filter_shared_runs(unpack_records(batches, _RUN_DTYPE))
        yield pack_spans(runs["doc_id"], runs["start"], runs["windows"], num_partitions)

    def group_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_ids, starts, counts = unpack_spans(batches)
        order = np.lexsort((starts, doc_ids))
        doc_offsets = find_run_offsets(doc_ids[order])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[order[doc_offsets[:-1]]],
                "starts": to_lists(starts[order], doc_offsets),
                "windows": to_lists(counts[order], doc_offsets),
            }
        )

    # A run's target partition depends on its batch, so task retries must see the same row order.
    sorted_df = texts_df.sortWithinPartitions("doc_id")
    by_anchor_df = shuffle_packets(
        sorted_df.mapInArrow(emit_runs, PACKET_SCHEMA), num_partitions
    )
    by_document_df = shuffle_packets(
        by_anchor_df.mapInArrow(keep_shared_runs, PACKET_SCHEMA), num_partitions
    )
    return by_document_df.mapInArrow(
        group_by_document, "doc_id long, starts array<long>, windows array<long>"
    )


def split_into_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the texts' windows into runs; return each run's start, window count and anchor."""
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    run_batches = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        anchors = _compute_window_anchors(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            window_size,
        )
        run_offsets = find_run_offsets(
            anchors, is_valid_start[batch_start : batch_start + len(anchors)]
        )
        is_valid_run = is_valid_start[batch_start + run_offsets[:-1]]
        starts = run_offsets[:-1][is_valid_run]
        run_batches.append(
            (batch_start + starts, np.diff(run_offsets)[is_valid_run], anchors[starts])
        )
    starts, counts, anchors = map(np.concatenate, zip(*run_batches))

    num_chunks = -(-counts // MAX_RUN_LENGTH)
    chunk_offsets = concat_ranges(0, num_chunks) * MAX_RUN_LENGTH
    counts = np.minimum(np.repeat(counts, num_chunks) - chunk_offsets, MAX_RUN_LENGTH)
    return (
        np.repeat(starts, num_chunks) + chunk_offsets,
        counts,
        np.repeat(mix64(anchors), num_chunks),
    )


def _anchor_bytes(window_size: int) -> int:
    return 8 * max(1, window_size // 16)


def _compute_window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    anchor_size = _anchor_bytes(window_size)
    uint64_words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - anchor_size + 1, np.uint64)
    for start in range(0, anchor_size, 8):
        hashes += uint64_words[start : start + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
    covered_bytes = anchor_size
    while covered_bytes < window_size:
        step = min(covered_bytes - anchor_size + 1, window_size - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
    return hashes


def _partition_runs_by_anchor(
    batch: pa.RecordBatch, window_size: int, num_partitions: int
) -> pa.RecordBatch:
    """Pack a batch's runs into packets, partitioned by anchor.

    If an anchor occurs in several documents of the batch, only its first and last runs go to
    its partition. The rest are known to be shared and are partitioned by document to avoid skew.
    """
    data, offsets = from_binary(batch["text"])
    starts, counts, anchors = split_into_anchored_runs(data, offsets, window_size)
    row_indices = offsets_to_row_indices(np.searchsorted(starts, offsets))
    doc_ids = batch["doc_id"].to_numpy()[row_indices]

    codes, unique_anchors = pd.factorize(anchors)
    run_indices = np.arange(len(codes))
    first_run = np.full(len(unique_anchors), len(codes))
    last_run = np.zeros(len(unique_anchors), np.int64)
    np.minimum.at(first_run, codes, run_indices)
    np.maximum.at(last_run, codes, run_indices)
    first_run = first_run[codes]
    last_run = last_run[codes]
    is_known_shared = (
        (row_indices[first_run] != row_indices[last_run])
        & (run_indices != first_run)
        & (run_indices != last_run)
    )

    tags = np.where(is_known_shared, _KNOWN_SHARED_TAG, anchors.astype(np.uint32) | 1)
    runs = np.rec.fromarrays(
        [tags, doc_ids, starts - offsets[row_indices], counts], _RUN_DTYPE
    )
    return pack_records(
        runs,
        np.where(is_known_shared, mix64(doc_ids.view(np.uint64)), anchors),
        num_partitions,
    )


def _filter_shared_runs(runs: np.ndarray) -> np.ndarray:
    sort_keys = np.sort(
        runs["tag"].astype(np.uint64) << 32 | np.arange(len(runs), dtype=np.uint64)
    )
    order = (sort_keys & 0xFFFFFFFF).view(np.int64)
    tag_offsets = find_run_offsets(sort_keys >> 32)
    doc_ids = runs["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, tag_offsets[:-1]) < np.maximum.reduceat(
        doc_ids, tag_offsets[:-1]
    )
    is_shared |= sort_keys[tag_offsets[:-1]] >> 32 == _KNOWN_SHARED_TAG
    return runs.take(order[np.repeat(is_shared, np.diff(tag_offsets))])
