"""Test token counts, SentencePiece encoding and the token store against reference tokenizers."""

import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.made_up import collect_by_id, documents, generate_edge_case_texts
from tillcast.llm.addressable_codes import AddressableCodes, encode_codes
from tillcast.llm.jobs import BYTE_BPE_FILE, PIECE_BPE_FILE, resolve_tokenizer_path
from tillcast.llm.pair_heap import merge_symbols
from tillcast.llm.sentence_pieces import decode_pieces, encode_pieces
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.token_store import TokenStore

BPE_FILE = resolve_tokenizer_path(BYTE_BPE_FILE)
PIECE_FILE = resolve_tokenizer_path(PIECE_BPE_FILE)
NULL_AND_DUPLICATE_ID_ROWS = [
    (None, "no id"),
    (1, "twice"),
    (1, "twice"),
    (2, "alpha"),
    (2, "omega"),
    (2, None),
]


def get_reference_token_ids(texts: dict[int, str | None]) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(BPE_FILE).encode
    return {
        doc_id: encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def test_heap_merges_by_rank_then_left_to_right():
    merges = {("a", "a"): (1, "aa"), ("a", "b"): (0, "ab"), ("aa", "aa"): (2, "aaaa")}
    symbols = list("aaaaaab")
    assert merge_symbols(symbols, merges) == 4
    assert [symbol for symbol in symbols if symbol] == ["aaaa", "a", "ab"]


def test_token_counts_match_reference_tokenizer(spark):
    texts = generate_edge_case_texts()
    counts_df = count_tokens(documents(spark, texts), BPE_FILE, limit=9)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens", "over_limit") == {
        doc_id: (len((texts[doc_id] or "").encode()), len(ids), len(ids) > 9)
        for doc_id, ids in get_reference_token_ids(texts).items()
    }


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(malformed_df, BPE_FILE).first().n_tokens == len(
        get_reference_token_ids({1: "a\ufffdb"})[1]
    )


def test_rejects_tokenizer_that_normalizes_input(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, {}), resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [[], NULL_AND_DUPLICATE_ID_ROWS])
def test_counting_and_encoding_preserve_all_rows(spark, rows):
    docs_df = documents(spark, rows)
    expected_ids = sorted(str(doc_id) for doc_id, _ in rows)
    round_trip_df = decode_pieces(encode_pieces(docs_df, PIECE_FILE), PIECE_FILE)
    for result_df in (count_tokens(docs_df, BPE_FILE), round_trip_df):
        assert sorted(str(row.doc_id) for row in result_df.collect()) == expected_ids


@pytest.mark.parametrize("marks", [True, False])
def test_encoding_and_decoding_match_sentencepiece(spark, marks):
    texts = generate_edge_case_texts()
    tokenizer = SentencePieceProcessor(model_file=PIECE_FILE)
    encoded_df = encode_pieces(documents(spark, texts), PIECE_FILE, begin_and_end=marks)
    actual = collect_by_id(decode_pieces(encoded_df, PIECE_FILE), "ids", "text")
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_bos=marks, add_eos=marks)
        assert (unpack_token_ids(actual[doc_id][0]), actual[doc_id][1]) == (
            ids,
            tokenizer.decode(ids) or "",
        )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    tokenizer = SentencePieceProcessor(model_file=PIECE_FILE)
    rng = random.Random(3)
    pieces = "<unk> <s> </s> <0x20> <0xC3> <0xA9> <0xE2> ▁ ▁▁ ▁the a".split()
    sequences = [
        rng.choices(tokenizer.piece_to_id(pieces), k=n % 7) for n in range(2000)
    ]
    rows = [
        (n, np.array(ids, "<u4").tobytes() or None) for n, ids in enumerate(sequences)
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id int, ids binary"), PIECE_FILE
    )
    assert collect_by_id(decoded_df, "text") == {
        n: tokenizer.decode(seq) or "" for n, seq in enumerate(sequences)
    }


@pytest.mark.parametrize(
    "chunk_bits", [(8, 4, 4, 8, 8), (1, 1, 2, 4, 8, 8, 8), (4,) * 8]
)
@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_addressable_codes_round_trip_and_support_random_access(chunk_bits, size):
    rng = np.random.default_rng(size)
    values = (rng.integers(2**32, size=size) >> rng.integers(33, size=size)).astype(
        "<u4"
    )
    codes = AddressableCodes(encode_codes(values, chunk_bits))
    positions = rng.permutation(size)
    assert codes.all().tolist() == values.tolist()
    assert codes.at(positions).tolist() == values[positions].tolist()


def test_addressable_codes_are_compact_and_reject_invalid_input():
    encoded = encode_codes(np.arange(4096, dtype="<u4"))
    assert len(encoded) < 4096 * 13.5 / 8
    with pytest.raises(IndexError):
        AddressableCodes(encoded).at([4096])
    with pytest.raises(ValueError, match="cut off"):
        AddressableCodes(encoded[:-8])
    with pytest.raises(ValueError, match="hold every value"):
        encode_codes(np.array([256], "<u4"), (4, 4))


def test_token_store_persists_all_ids_in_document_order(spark, tmp_path):
    texts = generate_edge_case_texts()
    store = TokenStore(spark, str(tmp_path / "a store"), segment_tokens=3000)
    store.write(documents(spark, texts), BPE_FILE)
    # Simulate an orphaned file left by a failed task.
    Path(tmp_path, "a store/codes/000000-lost.dac").write_bytes(b"DAC1")

    stream, actual = [], collect_by_id(store.documents(), "start", "n_tokens", "ids")
    for doc_id, ids in sorted(get_reference_token_ids(texts).items()):
        assert actual.pop(doc_id) == (
            len(stream),
            len(ids) + 1,
            np.array([*ids, 2], "<u4").tobytes(),
        )
        stream += [*ids, 2]
    assert not actual

    valid_positions = [
        0,
        len(stream) - 1,
        *random.Random(1).choices(range(len(stream)), k=500),
    ]
    lookup_rows = [(pos,) for pos in (*valid_positions, None, -1, len(stream))]
    tokens_df = store.tokens_at(spark.createDataFrame(lookup_rows, "position long"))
    assert collect_by_id(tokens_df, "token_id") == {
        pos: stream[pos] for pos in valid_positions
    }
    with pytest.raises(FileExistsError):
        store.write(documents(spark, {}), BPE_FILE)


@pytest.mark.parametrize(
    ("rows", "kept"), [([], {}), (NULL_AND_DUPLICATE_ID_ROWS, {1: "twice", 2: "omega"})]
)
def test_token_store_deduplicates_by_doc_id(spark, work_dir, rows, kept):
    store = TokenStore(spark, work_dir)
    store.write(documents(spark, rows), BPE_FILE)
    stored = collect_by_id(store.documents(), "ids")
    assert {
        doc_id: unpack_token_ids(ids)[:-1] for doc_id, ids in stored.items()
    } == get_reference_token_ids(kept)
