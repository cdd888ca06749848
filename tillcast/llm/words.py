"""Dictionary encoding for a batch of texts, so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    Ragged,
    from_lists,
    lengths_to_offsets,
    to_binary,
    to_lists,
)

# Token ids are passed between operators as binary columns of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger batches have a lower ratio of distinct words to total words.
WORD_BATCH_BYTES = 14 << 20


@dataclass(frozen=True)
class Words:
    """``codes`` holds each word's index into ``distinct``; ``offsets`` marks text boundaries."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> "Words":
        """Split the bytes at each word start and text boundary, preserving every byte."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls.of(to_binary(data, boundaries), np.searchsorted(boundaries, offsets))

    def part(self, start: int, end: int) -> "Words":
        """Return the texts from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return Words(
            self.distinct, self.codes[offsets[0] : offsets[-1]], offsets - offsets[0]
        )

    def spell_out(self, values: np.ndarray, offsets: np.ndarray) -> Ragged:
        """Expand one row of values per distinct word into one concatenated row per text."""
        expanded, word_offsets = from_lists(to_lists(values, offsets).take(self.codes))
        return expanded, word_offsets[self.offsets]

    def add_up(self, counts: np.ndarray) -> np.ndarray:
        """Given one count per distinct word, return the sum over each text's words."""
        return np.diff(lengths_to_offsets(counts[self.codes])[self.offsets])


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and split on whitespace into words and text offsets; a blank text is one empty word."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    return words.flatten(), words.offsets.to_numpy().astype(np.int64)
