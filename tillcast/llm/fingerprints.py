"""Document fingerprints using one-permutation MinHash, with only Spark built-in functions.

Each word shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its
minimum hash (Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification: each
copies the first non-empty bin in its own probe sequence (Shrivastava, 2017). Only a few
low-order bits of each bin are stored, and the similarity estimate is corrected for random
collisions (Li and Koenig, 2010). A fingerprint is a row-level expression, so it needs no
shuffle and works in streaming queries.
"""

import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.corpus import evaluate_once, int_array_literal

# If this many probes fail, few bins are non-empty, and it is cheaper to compute the attempt at
# which the probe sequence reaches each of them. Both approaches find the same bin.
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``bins * bits`` bits, comparable only under the same settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bins < 64
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 64, and bits 1, 2, 4, 8 or 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of ``text`` as a non-null array of 64-bit words.

        The text is lowercased and split on ASCII whitespace. A text shorter than a shingle
        counts as one shingle, so null, empty and blank texts have the same fingerprint.
        """
        words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
        hashes = sort_array(evaluate_once(words, self._shingle_hashes))
        return evaluate_once(evaluate_once(hashes, self._bin_minima), self._packed)

    def likeness(self, one: Column, other: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        low_bit_mask = lit(int.from_bytes(low_bit_mask.to_bytes(8), signed=True)).cast(
            "long"
        )

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            diffs = (
                shiftrightunsigned(left.bitwiseXOR(right), n) for n in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), diffs).bitwiseAND(low_bit_mask)
            )

        mismatches_per_word = zip_with(one, other, count_mismatched_bins)
        mismatches = aggregate(
            mismatches_per_word, lit(0), lambda total, count: total + count
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return evaluate_once(
            estimate, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    def _bin(self, value: Column) -> Column:
        """Return the bin index of a hash. Indices increase with the signed hash value."""
        return (
            shiftright(value, 65 - self.bins.bit_length()).cast("int") + self.bins // 2
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        offsets = range(1, self.shingle_words)
        return transform(
            starts,
            lambda i: xxhash64(get(words, i), *(get(words, i + n) for n in offsets)),
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(get(sorted_hashes, i - 1))
            ),
        )

    def _by_bin(self, minima: Column) -> Column:
        """Place each minimum at its bin index, filling the gaps with nulls."""

        def pad_with_nulls(value: Column, i: Column) -> Column:
            prev_bin = coalesce(self._bin(get(minima, i - 1)), lit(-1))
            padding = array_repeat(
                lit(None).cast("long"), self._bin(value) - prev_bin - 1
            )
            return concat(padding, array(value))

        return flatten(transform(minima, pad_with_nulls))

    def _packed(self, minima: Column) -> Column:
        bins_per_word = 64 // self.bits
        first_bins = sequence(lit(0), lit(self.bins - 1), lit(bins_per_word))

        def pack(by_bin: Column) -> Column:
            # Rehash with the bin index so the bits of densified values stay independent.
            def append_bin(word: Column, bin_idx: Column) -> Column:
                value = xxhash64(self._densified(bin_idx, by_bin, minima), bin_idx)
                return shiftleft(word, self.bits).bitwiseOR(
                    value.bitwiseAND(2**self.bits - 1)
                )

            def pack_word(first_bin: Column) -> Column:
                bin_indices = sequence(first_bin, first_bin + bins_per_word - 1)
                return aggregate(bin_indices, lit(0).cast("long"), append_bin)

            return transform(first_bins, pack_word)

        return evaluate_once(self._by_bin(minima), pack)

    def _densified(self, bin_idx: Column, by_bin: Column, minima: Column) -> Column:
        """Return the bin's minimum, probing for a non-empty bin if it has none.

        Attempt t probes ``bin_idx + t * stride``; an odd stride reaches every bin.
        """
        rand = random.Random(self.seed).random
        strides = [int(rand() * self.bins) | 1 for _ in range(self.bins)]
        stride = int_array_literal(strides)[bin_idx]
        inverse = int_array_literal([pow(value, -1, self.bins) for value in strides])[
            bin_idx
        ]

        def probe(attempt: Column | int) -> Column:
            return get(by_bin, (bin_idx + stride * attempt).bitwiseAND(self.bins - 1))

        def attempts_to_reach(value: Column) -> Column:
            return ((self._bin(value) - bin_idx) * inverse).bitwiseAND(self.bins - 1)

        return coalesce(
            get(by_bin, bin_idx),
            *(probe(attempt) for attempt in range(1, _DIRECT_PROBES + 1)),
            probe(array_min(transform(minima, attempts_to_reach))),
        )


def fingerprint_documents(
    docs: DataFrame, method: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one.

    All other columns and all rows, including duplicates, are preserved. Null text is treated as
    empty. Texts are never truncated, and empty input produces an empty result.
    """
    return docs.withColumn("fingerprint", method.fingerprint(col("text")))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(digits, ""))
