"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

A shingle's weight is its frequency. The probability Jaccard similarity of two texts
(Moulton and Jiang, 2018) equals the plain Jaccard similarity when no shingle repeats, and is
the collision probability of each register in their signatures (Ertl, 2020).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from tillcast.llm.words import split_lowercase_words

_HASH_BITS = 52
_ALL_BITS = np.uint64(2**64 - 1)

# Maximum texts per batch, since the text index and hash are packed into one 64-bit sort key.
MAX_TEXTS = 1 << 64 - _HASH_BITS


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of each text in ascending order, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Build ``size``-word shingles. A shorter or empty text yields a single shingle."""
        if len(texts) > MAX_TEXTS:
            raise ValueError(f"At most {MAX_TEXTS} texts can be shingled at once")
        words, offsets = split_lowercase_words(texts)
        counts = np.diff(offsets)
        padded_offsets = lengths_to_offsets(counts + size - 1)
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = _hash_words(
            *from_binary(words)
        )
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]

        counts = np.maximum(counts - size + 1, 1)
        hashes = (
            mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
            >> 64 - _HASH_BITS
        )
        text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
        keys = np.sort(text_indices << _HASH_BITS | hashes)
        runs = find_run_offsets(keys)
        distinct = keys[runs[:-1]] & _ALL_BITS >> 64 - _HASH_BITS
        return cls(
            distinct,
            np.diff(runs).astype(np.int32),
            runs.searchsorted(lengths_to_offsets(counts)),
        )

    def row(self, text_index: int) -> slice:
        return slice(self.offsets[text_index], self.offsets[text_index + 1])

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at two indices.

        A shared shingle with weight ratio r contributes x / sum(max(x, r * y)), summing over
        all shingles. Sorting by ratio reduces those denominators to two cumulative sums.
        """
        left, right = self.row(left), self.row(right)
        _, left_idx, right_idx = np.intersect1d(
            self.hashes[left], self.hashes[right], True, True
        )
        x = self.weights[left][left_idx]
        y = self.weights[right][right_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_dominant_sum = self.weights[left].sum() - np.cumsum(x)
        y_dominant_sum = self.weights[right].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(x / (x_dominant_sum + x / y * y_dominant_sum)))

    def signatures(self, n_registers: int) -> np.ndarray:
        """Return the hash of the earliest-arriving shingle for each text and register.

        Each shingle seeds its own Poisson process, with its weight as the rate, and assigns
        each arrival to a random register. Sampling stops once the arrival time can no longer
        lower any of the text's register minima, usually after one arrival in a long text.
        """
        n_texts = len(self.offsets) - 1
        min_times = np.full(n_texts * n_registers, np.inf)
        signatures = np.zeros(n_texts * n_registers, np.uint64)
        hashes = self.hashes
        weights = self.weights
        text_indices = offsets_to_row_indices(self.offsets)
        last_times, n_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            # Short texts need many arrivals per shingle, so draw progressively more per round.
            steps = (
                np.arange(n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64)[:, None]
                + 1
            )
            random = mix64(hashes + steps * GOLDEN_RATIO_64)
            times = np.log(((random >> 24).view(np.int64) + 0.5) / 2**40) / -weights
            times[0] += last_times
            for step in range(1, len(times)):
                times[step] += times[step - 1]
            slots = text_indices * n_registers + (
                (random & 0xFFFFFF) * n_registers >> 24
            ).view(np.int64)
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            updated = np.flatnonzero(min_times[slots] == times)
            signatures[slots.ravel()[updated]] = hashes[updated % len(hashes)]

            stop_times = min_times.reshape(n_texts, n_registers).max(axis=1)
            active = np.flatnonzero(times[-1] < stop_times[text_indices])
            hashes = hashes[active]
            weights = weights[active]
            text_indices = text_indices[active]
            last_times = times[-1][active]
            n_draws = n_draws + len(steps)
        return signatures.reshape(n_texts, n_registers)

    def band_keys(self, n_bands: int, band_size: int) -> np.ndarray:
        """Return an LSH key per text and band. Keys match if all the band's registers match."""
        registers = self.signatures(n_bands * band_size).reshape(-1, n_bands, band_size)
        keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for i in range(band_size):
            keys = mix64(keys + registers[:, :, i])
        return keys.view(np.int64)


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash every word eight bytes at a time."""
    lengths = np.diff(offsets)
    chunk_offsets = lengths_to_offsets(np.maximum(lengths + 7 >> 3, 1))
    word_idx = offsets_to_row_indices(chunk_offsets)
    bytes_left = lengths[word_idx] - 8 * (
        np.arange(len(word_idx)) - chunk_offsets[word_idx]
    )
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunks = uint64_view[offsets[1:][word_idx] - bytes_left]
    chunks &= ~(_ALL_BITS << (8 * np.minimum(bytes_left, 8)).view(np.uint64))
    return np.add.reduceat(
        mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64), chunk_offsets[:-1]
    )
