"""Count BPE tokens without materializing them, as each word's symbol count minus its merges."""

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.llm.arrays import rebatch_by_size, lengths_to_offsets
from tillcast.llm.byte_bpe import ByteBpe, compute_word_offsets
from tillcast.llm.corpus import repartition_small_input, select_doc_texts
from tillcast.llm.pair_heap import merge_symbols
from tillcast.llm.words import WORD_BATCH_BYTES

# Each task clears its token count cache once the cached words exceed this total size.
_MAX_CACHE_BYTES = 5 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    Counts match the tokenizers library for a byte-level BPE file, with no tokens added or
    truncated; a special token in the text counts as one token. Null text is treated as empty and
    has no tokens. Null and duplicate ids pass through, and other columns are ignored. Texts of any
    length are counted in full, and empty input returns an empty result.
    """
    bpe = ByteBpe(tokenizer_path)

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_counter = cache(lambda: _TokenCounter(bpe))
        for batch in rebatch_by_size(batches, "text", WORD_BATCH_BYTES):
            counts = pa.array(get_counter().count(batch["text"]))
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    texts = repartition_small_input(select_doc_texts(docs)).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    token_counts = texts.mapInArrow(
        add_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)


class _TokenCounter:
    def __init__(self, bpe: ByteBpe):
        self._bpe = bpe
        self._merges = {
            pair: (rank, "".join(pair)) for rank, pair in enumerate(bpe.merges())
        }
        self._split_off_specials = _make_special_token_splitter(bpe.special_tokens)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._known: dict[str, int] = {}
        self._known_bytes = 0

    def count(self, texts: pa.Array) -> np.ndarray:
        words = self._bpe.words(texts)
        sizes = []
        counts = []
        for line in self._bpe.lines(words):
            for i, segment in enumerate(self._split_off_specials(line)):
                if i % 2:
                    sizes.append(len(segment.encode()))
                    counts.append(1)
                    continue
                for symbols, _ in self._split(segment):
                    sizes.append(len(symbols))
                    counts.append(self._known.get(symbols) or self._work_out(symbols))
        return words.add_up(
            np.diff(lengths_to_offsets(counts)[compute_word_offsets(words, sizes)])
        )

    def _work_out(self, symbols: str) -> int:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        self._known_bytes += len(symbols)
        self._known[symbols] = count = len(symbols) - merge_symbols(
            list(symbols), self._merges
        )
        return count


def _make_special_token_splitter(
    special_tokens: list[str],
) -> Callable[[str], list[str]]:
    """Return a function that splits a line into alternating plain text and special tokens."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})").split
