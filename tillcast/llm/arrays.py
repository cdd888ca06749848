"""Task-local helpers for ragged arrays, stored as a flat values array plus row offsets."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Ragged = tuple[np.ndarray, np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Minimum size counted per row, so a batch's byte limit also caps its row count.
_MIN_ROW_BYTES = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_bounded_slices(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``max_values`` values, or of one oversized row."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def from_binary(column: pa.Array, dtype: np.dtype = np.uint8) -> Ragged:
    """Return the values (zero-copy) and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row."""
    offsets_buffer = pa.array(
        offsets.astype(np.int64) * values.itemsize, pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_lists(column: pa.Array) -> Ragged:
    """Return the values and offsets of a numeric list column without nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert numeric or boolean columns without nulls to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch holds about ``max_bytes`` of a string or binary column."""
    _release_unused_memory()
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(np.maximum(row_sizes, _MIN_ROW_BYTES))
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if remaining_bytes <= 0:
                pending = [_concat_batches(pending)]
                remaining_bytes = max_bytes
                yield pending.pop()
    if pending:
        yield _concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by numeric keys so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = _concat_batches([*pending, batch])
        last_group_start = find_run_offsets(*columns_to_numpy(batch, *keys))[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def _release_unused_memory() -> None:
    """Return freed memory to the OS; in reused workers, Arrow and libc retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
