"""SentencePiece BPE encoding and decoding, with merges vectorized across the words of a batch.

The sentencepiece library is only used to load the model. The symbols of all distinct words are
stored in one flat array; each round finds every word's best pair with a segmented minimum, merges
all those pairs at once and compacts the array, until no mergeable pairs remain.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from tillcast.llm.arrays import (
    Ragged,
    rebatch_by_size,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    iter_bounded_slices,
    to_binary,
)
from tillcast.llm.corpus import repartition_small_input, select_doc_texts
from tillcast.llm.pair_heap import merge_symbols
from tillcast.llm.words import TOKEN_ID_DTYPE, Words

_SPACE_MARK = "\u2581"
_NO_RANK = np.iinfo(np.int32).max
_TOMBSTONE = -1
_ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_BYTES = 2 << 20
_VECTORIZED_BATCH_BYTES = 1 << 17

# Vectorized merging takes one round per merge, so its cost is quadratic in word length.
# Longer unsplittable runs, such as a page of one letter, use an equivalent heap-based merge.
_MAX_VECTORIZED_LENGTH = 512

# Synthetic input that detects normalization, whitespace trimming or an unsupported model type.
_PROBE_TEXT = "  Ünchanged  ﬁne\ttext,\n12 \U0001f9ff internationalization "

# Decoding with surrogateescape turns every invalid byte into one of these surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(
    docs: DataFrame, model_path: str, begin_and_end: bool = True
) -> DataFrame:
    """Encode each row as sentencepiece does, returning ``doc_id`` and little-endian uint32 ``ids``.

    Null text is treated as empty and yields only the BOS and EOS ids. Null and duplicate document
    ids pass through, and other columns are ignored. Ties between merges go to the leftmost pair.
    Texts are never truncated, and empty input returns an empty result.
    """
    model = PieceModel(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _ENCODE_BATCH_BYTES):
            ids = to_binary(*model.encode(batch["text"], begin_and_end))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return repartition_small_input(select_doc_texts(docs)).mapInArrow(
        encode, "doc_id long, ids binary"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row as sentencepiece does, returning ``doc_id``, ``ids`` and ``text``.

    Null ``ids`` decode to an empty string. Invalid UTF-8 bytes become U+FFFD. Other columns
    are ignored. Empty input returns an empty result.
    """
    model = PieceModel(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "ids", _DECODE_BATCH_BYTES):
            yield batch.append_column(
                "text", model.decode(*from_binary(batch["ids"], TOKEN_ID_DTYPE))
            )

    rows = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return rows.mapInArrow(decode, "doc_id long, ids binary, text string")


class PieceModel:
    """A BPE model with byte fallback and no normalization other than adding a leading space.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus
    its code point.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(processor.vocab_size()))
        self._size = len(ids)
        self._begin = processor.bos_id()
        self._end = processor.eos_id()
        self._is_control = np.array(processor.is_control(ids))
        self._is_byte = np.array(processor.is_byte(ids))
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        is_normal = ~(
            self._is_control | self._is_byte | np.array(processor.is_unknown(ids))
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        self._index_pairs(vocab, np.array(processor.get_score(ids)))
        self._index_surfaces(vocab, processor)
        supported = (
            self._is_byte[self._byte_ids].all()
            and not any(" " in piece.lstrip(" ") for piece in vocab)
            and self.encode(pa.array([_PROBE_TEXT]), False)[0].tolist()
            == processor.encode(_PROBE_TEXT)
        )
        if not supported:
            raise ValueError(
                f"{path} is not a word-wise BPE with byte fallback and no normalizer"
            )

    def _index_pairs(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        characters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._code_points = pd.Index(list(characters), np.int64)
        self._character_ids = np.array(list(characters.values()))
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._merges = {
            (vocab[piece[:split]], vocab[piece[split:]]): (ranks[piece_id], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(_pair_keys(*np.array(list(self._merges)).T))
        # The last entry is a sentinel for failed pair lookups, which return index -1.
        self._ranks, self._products = np.array(
            [*self._merges.values(), (_NO_RANK, 0)]
        ).T.copy()
        bigrams = {pair for piece in vocab for pair in zip(piece, piece[1:])}
        bigram_ids = [
            (vocab[a], vocab[b]) for a, b in bigrams if a in vocab and b in vocab
        ]
        self._touching = pd.Index(_pair_keys(*np.array(bigram_ids).T))

    def _index_surfaces(
        self, vocab: dict[str, int], processor: SentencePieceProcessor
    ) -> None:
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        self._opens_with_space = np.zeros(self._size, bool)
        self._opens_with_space[
            [i for piece, i in vocab.items() if piece.startswith(" ")]
        ] = True
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self._size)]
        )

    def encode(self, texts: pa.Array, begin_and_end: bool) -> Ragged:
        data, offsets = from_binary(pc.replace_substring(texts, _SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        spaces = data == ord(" ")
        words = Words.cut(
            data, offsets + lengths_to_offsets(non_empty), spaces & ~np.roll(spaces, 1)
        )

        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        counts = [np.empty(0, np.int64)]
        for start, end in iter_bounded_slices(
            from_binary(words.distinct)[1], _VECTORIZED_BATCH_BYTES
        ):
            batch_ids, batch_offsets = self._encode_words(
                *from_binary(words.distinct[start:end])
            )
            ids.append(batch_ids)
            counts.append(np.diff(batch_offsets))
        ids, offsets = words.spell_out(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )
        if not begin_and_end:
            return ids, offsets
        bos_eos_ids = np.tile([self._begin, self._end], len(texts))
        with_bos_eos = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        return with_bos_eos, offsets + 2 * np.arange(len(offsets))

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> Ragged:
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_idx = self._code_points.get_indexer(code_points)
        symbols = np.where(
            char_idx < 0, self._size + code_points, self._character_ids[char_idx]
        )

        # Split words between characters that are not adjacent in any piece, as they cannot merge.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._touching.get_indexer(_pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[np.searchsorted(char_offsets, offsets)] = True
        symbols = self._merge(symbols, np.flatnonzero(is_boundary))

        # Store each piece id at its first byte; unknown characters fall back to one id per byte.
        unknown = symbols >= self._size
        ids = np.where(
            np.repeat(unknown, np.diff(char_offsets)), self._byte_ids[data], _TOMBSTONE
        )
        ids[char_offsets[:-1][~unknown]] = symbols[~unknown]
        positions = np.flatnonzero(ids != _TOMBSTONE)
        return ids[positions].astype(TOKEN_ID_DTYPE), np.searchsorted(
            positions, offsets
        )

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply all BPE merges, storing each resulting piece at its first character's position."""
        result = np.full(len(symbols), _TOMBSTONE)
        starts, lengths = offsets[:-1], np.diff(offsets)
        too_long = lengths > _MAX_VECTORIZED_LENGTH
        for start, end in zip(starts[too_long], offsets[1:][too_long]):
            run = symbols[start:end].tolist()
            merge_symbols(run, self._merges)
            result[start:end] = [
                _TOMBSTONE if symbol is None else symbol for symbol in run
            ]
        positions = concat_ranges(starts[~too_long], lengths[~too_long])
        result[positions] = self._merge_in_rounds(
            symbols[positions], lengths[~too_long]
        )
        return result

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        result = np.full(len(symbols), _TOMBSTONE)
        positions = changed = np.arange(len(symbols))
        pairs = np.empty(len(symbols), np.int64)
        offsets = lengths_to_offsets(lengths)
        while len(symbols):
            keys = _pair_keys(symbols[changed], symbols.take(changed + 1, mode="clip"))
            pairs[changed] = self._pairs.get_indexer(keys)
            pairs[offsets[1:] - 1] = -1
            ranked = self._ranks[pairs] << 32 | np.arange(len(pairs))
            best = np.minimum.reduceat(ranked, offsets[:-1])
            has_merge = best >> 32 != _NO_RANK
            left = best[has_merge] & 0xFFFFFFFF
            symbols[left] = self._products[pairs[left]]

            is_active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]
            is_active[left + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            pairs = pairs[active]
            index_in_word = left - offsets[:-1][has_merge]
            lengths = lengths[has_merge] - 1
            offsets = lengths_to_offsets(lengths)
            merged_idx = offsets[:-1] + index_in_word
            changed = np.concatenate([merged_idx, merged_idx[index_in_word > 0] - 1])
        return result

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, piece_offsets = from_binary(self._surfaces.take(ids))
        content = data.tobytes()
        is_control = self._is_control[ids]
        # Control pieces emit no text, but a UTF-8 sequence cannot span one.
        breaks = np.flatnonzero(is_control)
        break_offsets = np.searchsorted(breaks, offsets).tolist()
        break_bytes = piece_offsets[breaks].tolist()

        non_control = np.append(np.flatnonzero(~is_control), len(ids))
        first = non_control[np.searchsorted(non_control, offsets[:-1])]
        has_prefix_space = np.append(self._opens_with_space[ids], False)[first] & (
            first < offsets[1:]
        )
        bounds = piece_offsets[offsets].tolist()
        texts = []
        for row, prefix_len in enumerate(has_prefix_space.tolist()):
            row_breaks = break_bytes[break_offsets[row] : break_offsets[row + 1]]
            parts = zip([bounds[row], *row_breaks], [*row_breaks, bounds[row + 1]])
            texts.append(
                "".join(_decode_utf8(content[a:b]) for a, b in parts)[prefix_len:]
            )
        return pa.array(texts, pa.string())


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left * 0x7FFFFFFF + right


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
