"""Directly addressable codes: variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of the values that need one, and so on. Each level has a
continuation bitmap, where the rank of a set bit is the index of the value's chunk in the next
level (Brisaboa, Ladra and Navarro, 2013).

The layout is little-endian, with every section padded to a multiple of 8 bytes::

    "DAC1", number of levels (uint32)
    for each level: bits per chunk, number of chunks (2 x uint32)
    for each level: its chunks; then, unless it is the last level, its bitmap in blocks of
                    512 bits and the rank directory: set-bit count before each block (uint32)
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Chunk width in bits for each level. Frequent tokens have low ids and take 8 or 12 bits.
CHUNK_BITS = (8, 4, 4, 8, 8)

_MAGIC = b"DAC1"
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def encode_codes(values: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS) -> bytes:
    """Encode unsigned 32-bit integers, omitting unused levels."""
    if any(8 % bits for bits in chunk_bits) or int(values.max(initial=0)) >> sum(
        chunk_bits
    ):
        raise ValueError(
            "Chunks must have 1, 2, 4 or 8 bits and together hold every value"
        )
    level_headers, sections = [], []
    for bits in chunk_bits:
        level_headers.append((bits, len(values)))
        sections.append(
            _pack(values.astype(np.uint8) & np.uint8((1 << bits) - 1), bits)
        )
        has_next = values >= 1 << bits
        if not has_next.any():
            break
        bitmap = _pad_to_multiple(
            np.packbits(has_next, bitorder="little"), _BLOCK_BITS // 8
        )
        popcounts = (
            np.bitwise_count(bitmap.view("<u8")).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )
        sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
        values = np.compress(has_next, values) >> bits
    header = (
        _MAGIC + np.append(len(level_headers), level_headers).astype("<u4").tobytes()
    )
    return b"".join(
        [header, *(_pad_to_multiple(section.view(np.uint8), 8) for section in sections)]
    )


@dataclass(frozen=True)
class _Level:
    bits: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.bits
        return self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.bits) - 1

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return self.bitmap[indices >> 3] >> (indices & 7) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index using one directory entry and one bitmap block."""
        blocks, bit_offsets = np.divmod(indices, _BLOCK_BITS)
        words = self.bitmap.view("<u8").reshape(-1, _BLOCK_WORDS)[blocks]
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(words) - np.bitwise_count(words >> prefix_bits)
        return self.directory[blocks] + popcounts.sum(axis=1, dtype=np.int64)


class AddressableCodes:
    """A zero-copy view of encoded values; memory-mapped files are read on demand."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        if data[:4].tobytes() != _MAGIC:
            raise ValueError("These bytes are not directly addressable codes")
        num_levels = int(data[4:8].view("<u4")[0])
        offset = 8 + 8 * num_levels
        self._levels = []
        for level_index, (bits, size) in enumerate(
            data[8:offset].view("<u4").reshape(-1, 2).tolist()
        ):
            num_blocks = -(-size // _BLOCK_BITS) if level_index < num_levels - 1 else 0
            sections = []
            for length in (
                -(-size * bits // 8),
                num_blocks * _BLOCK_BITS // 8,
                num_blocks * 4,
            ):
                sections.append(data[offset : offset + length])
                offset += length + -length % 8
            self._levels.append(
                _Level(bits, size, sections[0], sections[1], sections[2].view("<u4"))
            )
        if offset > len(data):
            raise ValueError("The codes are cut off")

    def __len__(self) -> int:
        return self._levels[0].size

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at the given indices, using a few reads per value and level."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"There are {len(self)} values")
        values = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_next = level.continues_at(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift += level.bits
        return values.astype("<u4")

    def all(self) -> np.ndarray:
        """Decode all values in order, without rank queries."""
        high_bits = None
        for level in reversed(self._levels):
            values = _unpack(level.chunks, level.bits)[: level.size].astype("<u4")
            if high_bits is not None:
                has_next = np.unpackbits(
                    level.bitmap, count=level.size, bitorder="little"
                )
                values[np.flatnonzero(has_next.view(bool))] |= high_bits << level.bits
            high_bits = values
        return high_bits


def _pad_to_multiple(data: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(data, (0, -len(data) % multiple))


def _pack(chunks: np.ndarray, bits: int) -> np.ndarray:
    columns = _pad_to_multiple(chunks, 8 // bits).reshape(-1, 8 // bits).T
    return np.bitwise_or.reduce(
        [column << bits * i for i, column in enumerate(columns)]
    )


def _unpack(packed: np.ndarray, bits: int) -> np.ndarray:
    columns = [packed >> shift & (1 << bits) - 1 for shift in range(0, 8, bits)]
    return np.stack(columns, axis=1).ravel()
