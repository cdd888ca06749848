"""Exact substring deduplication: remove passages that occur in an earlier document.

A corpus-wide suffix array does not fit in one task, and merging transforms across a cluster would
shuffle the corpus once per symbol of depth. Instead, windows are partitioned by anchor (see
``anchors``), which co-locates identical windows, and each group is indexed locally:

1. Later exact duplicates of a document are marked as fully repeated and skip indexing.
2. Runs of windows with a shared anchor are extracted as segments. Before the shuffle, identical
   segments in a batch are combined into one row for their first document.
3. Each task splits its segments into shards, computes each shard's Burrows-Wheeler transform,
   and merges them by interleave refinement (see ``bwt``). The common prefixes give each window's
   suffix interval, in which every occurrence outside the first document is a repeat.
4. Repeated windows are shuffled by document and merged into maximal spans.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
    when,
    zip_with,
)

from tillcast.llm.anchors import (
    MAX_RUN_LENGTH,
    split_into_anchored_runs,
    find_shared_runs,
)
from tillcast.llm.arrays import (
    rebatch_by_size,
    from_binary,
    from_lists,
    columns_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    iter_bounded_slices,
    to_binary,
    to_lists,
    rebatch_by_key,
)
from tillcast.llm.bwt import find_repeat_intervals
from tillcast.llm.corpus import (
    evaluate_once,
    digest,
    find_duplicates_by_digest,
    deduplicate_by_id,
    repartition_small_input,
    staged,
    estimate_num_partitions,
    select_doc_texts,
    sanitize_text,
)
from tillcast.llm.parcels import (
    PACKET_SCHEMA,
    shuffle_packets,
    pack_spans,
    unpack_spans,
)
from tillcast.sources.files import materialize

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SEGMENT_SCHEMA = (
    "anchor long, doc_id long, starts array<long>, size long, segment binary"
)
_BATCH_BYTES = 4 << 20

# Symbols per BWT merge and per shard, sized to fit in a CPU core's cache.
_MERGED_SYMBOLS = 30_000
_SHARD_SYMBOLS = 1 << 13


def remove_repeats(docs: DataFrame, window: int = 50, crowd: int = 16_384) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Adds or replaces three columns: the removed ``spans`` (maximal, ascending, end-exclusive),
    ``kept_bytes``, and ``kept_text``, which also drops any character that a span partly covers.
    Substrings are matched against the original input and never cross documents; repeats within a
    single document are kept. Null text is treated as empty, and text shorter than the window is
    unchanged. Rows with a null id are dropped, and duplicate ids keep only the greatest text.
    To limit skew, an anchor with more than ``crowd`` segments, or more than one task's share,
    is split by window; this does not affect the result. Texts are never truncated, and empty
    input returns an empty result.
    """
    if not 8 <= window <= _SHARD_SYMBOLS // 2:
        raise ValueError(f"The window must have 8 to {_SHARD_SYMBOLS // 2} bytes")
    docs = deduplicate_by_id(docs.drop("spans"))
    with_spans = docs.join(
        _find_repeated_spans(select_doc_texts(docs), window, crowd), "doc_id", "left"
    )
    content = sanitize_text().cast("binary")
    return with_spans.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    ).withColumns(
        {
            "kept_bytes": evaluate_once(
                content, lambda data: _text_outside_spans(data, False)
            ).cast("binary"),
            "kept_text": evaluate_once(
                content, lambda data: _text_outside_spans(data, True)
            ),
        }
    )


@staged
def _find_repeated_spans(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    texts = texts.where(octet_length("text") >= window)
    sizes = materialize(
        texts.select("doc_id", digest("text"), octet_length("text").alias("n"))
    )
    duplicate_ids = find_duplicates_by_digest(sizes).select("doc_id")
    total_bytes = sizes.agg(F.sum("n")).first()[0] or 0
    unique_texts = repartition_small_input(
        texts.join(duplicate_ids, "doc_id", "left_anti")
    )
    runs = materialize(find_shared_runs(unique_texts, window, total_bytes))
    n_partitions = estimate_num_partitions(texts.sparkSession, total_bytes)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            yield from _deduplicate_segments(_split_into_segments(batch, window))

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            rebatch_by_size(batches, "segment", 32 * _BATCH_BYTES), "anchor"
        ):
            row_offsets = find_run_offsets(batch["anchor"].to_numpy())
            byte_offsets = lengths_to_offsets(batch["size"].to_numpy())[row_offsets]
            repeats = [
                _find_segment_repeats(
                    batch[row_offsets[start] : row_offsets[end]], window
                )
                for start, end in iter_bounded_slices(byte_offsets, _MERGED_SYMBOLS)
            ]
            yield pack_spans(*map(np.concatenate, zip(*repeats)), n_partitions)

    def pack_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack_spans(*_expand_occurrences(batch), n_partitions)

    segments = materialize(
        texts.join(runs, "doc_id").mapInArrow(extract_segments, _SEGMENT_SCHEMA)
    )
    segments = _split_hot_anchors(
        segments, window, min(crowd, segments.count() // n_partitions + 1)
    )
    by_anchor = segments.where("segment IS NOT NULL").repartition("anchor")
    repeat_packets = by_anchor.sortWithinPartitions("anchor").mapInArrow(
        find_repeats, PACKET_SCHEMA
    )
    duplicate_segments = segments.where("segment IS NULL").select(
        "doc_id", "starts", "size"
    )
    duplicate_docs = sizes.join(duplicate_ids, "doc_id").select("doc_id", lit([0]), "n")
    duplicate_packets = duplicate_segments.union(duplicate_docs).mapInArrow(
        pack_duplicates, PACKET_SCHEMA
    )
    packets = shuffle_packets(repeat_packets.union(duplicate_packets), n_partitions)
    return packets.mapInArrow(
        _collect_maximal_spans, f"doc_id long, spans {_SPANS_TYPE}"
    )


def _split_into_segments(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = from_binary(batch["text"])
    starts, run_offsets = from_lists(batch["starts"])
    rows = offsets_to_row_indices(run_offsets)
    positions = offsets[rows] + starts
    sizes = from_lists(batch["windows"])[0] + window - 1
    run_positions, _, anchors = split_into_anchored_runs(data, offsets, window)
    max_size = MAX_RUN_LENGTH + window - 1
    padded = sliding_window_view(np.pad(data, (0, max_size)), max_size)[positions]
    return pa.record_batch(
        {
            "anchor": anchors[
                np.searchsorted(run_positions, positions, "right") - 1
            ].view(np.int64),
            "doc_id": batch["doc_id"].take(rows),
            "starts": _to_singleton_lists(starts),
            "size": sizes,
            "segment": to_binary(
                padded[np.arange(max_size) < sizes[:, None]], lengths_to_offsets(sizes)
            ),
        }
    )


def _to_singleton_lists(values: np.ndarray) -> pa.Array:
    return to_lists(values, np.arange(len(values) + 1))


def _expand_occurrences(
    segments: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Explode ``starts`` into the document id, start and size of each occurrence."""
    starts, offsets = from_lists(segments["starts"])
    doc_ids, sizes = (
        column[offsets_to_row_indices(offsets)]
        for column in columns_to_numpy(segments, "doc_id", "size")
    )
    return doc_ids, starts, sizes


def _deduplicate_segments(segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct segment, then null-segment rows for repeats in later documents."""
    _, codes, first_docs = _distinct_segments(segments)
    is_repeat = segments["doc_id"].to_numpy() > first_docs[codes]
    names = segments.schema.names
    first_rows = np.flatnonzero(~is_repeat)[
        np.argsort(codes[~is_repeat], kind="stable")
    ]
    group_offsets = find_run_offsets(codes[first_rows])
    starts, offsets = from_lists(segments["starts"].take(first_rows))
    anchors, doc_ids, _, sizes, contents = segments.take(
        first_rows[group_offsets[:-1]]
    ).columns
    yield pa.record_batch(
        [anchors, doc_ids, to_lists(starts, offsets[group_offsets]), sizes, contents],
        names,
    )

    doc_ids, starts, sizes = _expand_occurrences(segments.filter(is_repeat))
    doc_ids, starts, ends = _merge_spans(doc_ids, starts, starts + sizes)
    anchors = pa.nulls(len(starts), pa.int64())
    contents = pa.nulls(len(starts), pa.binary())
    yield pa.record_batch(
        [anchors, doc_ids, _to_singleton_lists(starts), ends - starts, contents], names
    )


def _split_hot_anchors(segments: DataFrame, window: int, crowd: int) -> DataFrame:
    """Reduce skew by splitting hot anchors' segments into windows, each keyed by its own hash."""
    unresolved = segments.where("segment IS NOT NULL")
    counts = unresolved.groupBy("anchor").count()
    hot_anchors = materialize(counts.where(col("count") > crowd).select("anchor"))
    if not hot_anchors.count():
        return segments
    steps = explode(sequence(lit(0), col("size") - window))
    window_expr = f"substring(segment, step + 1, {window})"
    exploded = unresolved.join(hot_anchors, "anchor", "left_semi").withColumn(
        "step", steps
    )
    windows = exploded.selectExpr(
        f"xxhash64({window_expr}) AS anchor",
        "doc_id",
        "transform(starts, start -> start + step) AS starts",
        f"bigint({window}) AS size",
        f"{window_expr} AS segment",
    )

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "segment", 32 * _BATCH_BYTES):
            yield from _deduplicate_segments(batch)

    deduplicated = materialize(windows.mapInArrow(deduplicate, _SEGMENT_SCHEMA))
    non_skewed = unresolved.join(hot_anchors, "anchor", "left_anti")
    return non_skewed.union(segments.where("segment IS NULL")).union(deduplicated)


def _distinct_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the segment dictionary, each row's code, and each segment's minimum ``doc_id``."""
    encoded = segments["segment"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_docs = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_docs, codes, segments["doc_id"].to_numpy())
    return encoded.dictionary, codes, first_docs


def _find_segment_repeats(
    segments: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document id, start and length of each run of windows seen in earlier documents."""
    distinct, codes, first_docs = _distinct_segments(segments)
    text, offsets = from_binary(distinct)

    # Windows that cross a segment boundary belong to no document.
    counts = np.diff(offsets) - window + 1
    first_doc_at = np.full(len(text), np.iinfo(np.int64).max)
    first_doc_at[concat_ranges(offsets[:-1], counts)] = np.repeat(first_docs, counts)
    suffixes, intervals = find_repeat_intervals(text, window, _SHARD_SYMBOLS)
    min_doc_ids = np.minimum.reduceat(first_doc_at[suffixes], intervals[:-1])
    first_doc_at[suffixes] = np.repeat(min_doc_ids, np.diff(intervals))

    rows = np.repeat(np.arange(len(codes)), counts[codes])
    steps = concat_ranges(0, counts[codes])
    is_repeat = (
        first_doc_at[offsets[codes][rows] + steps] < segments["doc_id"].to_numpy()[rows]
    )
    rows, steps = rows[is_repeat], steps[is_repeat]
    runs = find_run_offsets(rows, steps - np.arange(len(steps)))
    starts, list_offsets = from_lists(segments["starts"].take(rows[runs[:-1]]))
    run_idx = offsets_to_row_indices(list_offsets)
    doc_ids = segments["doc_id"].to_numpy()[rows[runs[run_idx]]]
    return doc_ids, starts + steps[runs[run_idx]], np.diff(runs)[run_idx] + window - 1


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document."""
    doc_codes, unique_ids = pd.factorize(doc_ids)
    starts = np.sort(doc_codes << 32 | starts)
    ends = np.sort(doc_codes << 32 | ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[gaps[:-1]], ends[gaps[1:]]
    return unique_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _collect_maximal_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_ids, starts, lengths = unpack_spans(batches)
    doc_ids, starts, ends = _merge_spans(doc_ids, starts, starts + lengths)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    offsets = find_run_offsets(doc_ids)
    yield pa.record_batch(
        {"doc_id": doc_ids[offsets[:-1]], "spans": to_lists(spans, offsets)}
    )


def _text_outside_spans(data: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside the spans into a string, which may not be valid UTF-8."""

    def align_to_char_boundary(position: Column, direction: int) -> Column:
        boundary = position + 3 * direction
        for candidate in (position + 2 * direction, position + direction, position):
            is_continuation = substring(data, candidate + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            boundary = when(is_continuation, boundary).otherwise(candidate)
        return boundary

    def slice_text(start: Column, end: Column) -> Column:
        if whole_characters:
            start = align_to_char_boundary(start, 1)
            end = align_to_char_boundary(end, -1)
        return substring(data, start + 1, end - start).cast("string")

    starts = concat(array(lit(0)), col("spans.end").cast("array<int>"))
    ends = concat(col("spans.start").cast("array<int>"), array(octet_length(data)))
    return array_join(zip_with(starts, ends, slice_text), "")
