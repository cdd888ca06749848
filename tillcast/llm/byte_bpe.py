"""Byte-level BPE encoding with the tokenizers library, encoding each distinct word only once.

The byte-level pre-tokenizer always starts a new token at a space followed by non-whitespace,
and the two sides of that boundary are tokenized independently. Texts can therefore be split
there, and the distinct words concatenated in any order. Punctuation after a letter also
starts a token, so splitting there further reduces the number of distinct words.
"""

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillcast.llm.arrays import (
    rebatch_by_size,
    from_binary,
    lengths_to_offsets,
    iter_bounded_slices,
)
from tillcast.llm.words import TOKEN_ID_DTYPE, WORD_BATCH_BYTES, Words

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b".,;:!?\n"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_WORDS_PER_LINE = 256
_WORDS_PER_RESULT = 1 << 18


class ByteBpe:
    """A tokenizer definition that is read on the driver and serialized with each task."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        spec = json.loads(self._definition)
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE that keeps its input unchanged"
            )
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_lengths = {
            token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
        }
        token_lengths |= {
            token_id: len(token.encode()) for token, token_id in added_tokens.items()
        }
        self.special_tokens = list(added_tokens)
        self._token_bytes = np.zeros(max(token_lengths) + 1, np.int32)
        self._token_bytes[list(token_lengths)] = list(token_lengths.values())
        self._may_follow_cut = np.ones(256, bool)
        self._may_follow_cut[
            [*_WHITESPACE_LEAD_BYTES, *(t.encode()[0] for t in added_tokens)]
        ] = False
        self._ends_word = np.zeros(256, bool)
        self._ends_word[
            list(set(_PUNCTUATION) - set("".join(added_tokens).encode()))
        ] = True

    def merges(self) -> list[tuple[str, str]]:
        """Return the BPE merge pairs, highest priority first."""
        pairs = json.loads(self._definition)["model"]["merges"]
        return [
            tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in pairs
        ]

    def words(self, texts: pa.Array) -> Words:
        data, offsets = from_binary(texts)
        is_boundary = self._safe_cuts(data, offsets)
        before_punctuation = np.flatnonzero(self._ends_word[data[1:]])
        is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
        return Words.cut(data, offsets, is_boundary)

    def lines(self, words: Words) -> Iterator[str]:
        """Yield the distinct words in order, concatenated where tokenization is unaffected."""
        data, offsets = from_binary(words.distinct)
        is_line_start = np.append(~self._safe_cuts(data, offsets)[offsets[:-1]], True)
        is_line_start[::_WORDS_PER_LINE] = True
        content = data.tobytes()
        for start, end in pairwise(offsets[is_line_start].tolist()):
            yield content[start:end].decode()

    def encode(
        self, batches: Iterator[pa.RecordBatch], eos_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of ``doc_id``, token ids and offsets; each document ends with ``eos_id``."""
        get_tokenizer = cache(self._load)
        for batch in rebatch_by_size(batches, "text", WORD_BATCH_BYTES):
            words = self.words(batch["text"])
            token_ids = [np.empty(0, TOKEN_ID_DTYPE)]
            for line in self.lines(words):
                (encoding,) = get_tokenizer().encode_batch_fast(
                    [line], add_special_tokens=False
                )
                token_ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            token_ids = np.concatenate(token_ids)
            word_offsets = compute_word_offsets(words, self._token_bytes[token_ids])
            for start, end in iter_bounded_slices(words.offsets, _WORDS_PER_RESULT):
                doc_token_ids, offsets = words.part(start, end).spell_out(
                    token_ids, word_offsets
                )
                ids_with_eos = np.insert(doc_token_ids, offsets[1:], eos_id)
                yield batch["doc_id"][start:end], ids_with_eos, offsets + np.arange(
                    len(offsets)
                )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: spaces followed by ordinary text in the same row."""
        is_boundary = data == ord(" ")
        is_boundary[:-1] &= self._may_follow_cut[data[1:]]
        is_boundary[offsets[offsets > 0] - 1] = False
        return is_boundary

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def compute_word_offsets(words: Words, piece_lengths: np.ndarray) -> np.ndarray:
    """Return the distinct words' offsets into the lines' pieces, given the pieces' byte lengths."""
    return np.searchsorted(
        lengths_to_offsets(piece_lengths), from_binary(words.distinct)[1]
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )
