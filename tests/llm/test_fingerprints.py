"""Test that fingerprints give unbiased Jaccard estimates and run no Python on executors."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.made_up import (
    documents,
    replace_random_words,
    generate_edge_case_texts,
    prose,
    words,
)
from tests.llm.test_near_duplicates import count_shingles
from tillcast.llm import fingerprints
from tillcast.llm.fingerprints import Fingerprinter, as_hex, fingerprint_documents


def compute_similarity_errors(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple[str, str]]
) -> np.ndarray:
    df = spark.createDataFrame(pairs, "one string, other string")
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(df.one), fingerprinter.fingerprint(df.other)
    )
    shingle_sets = [[count_shingles(text).keys() for text in pair] for pair in pairs]
    exact_jaccard = [
        len(left & right) / len(left | right) for left, right in shingle_sets
    ]
    return np.array([row[0] for row in df.select(similarity).collect()]) - exact_jaccard


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("length", [8, 40, 2000])
def test_similarity_is_unbiased_regardless_of_bin_occupancy(spark, length, bits):
    texts = (words(seed, length + length // 4) for seed in range(150))
    pairs = [(" ".join(text[:length]), " ".join(text[-length:])) for text in texts]
    errors = compute_similarity_errors(spark, Fingerprinter(bits=bits), pairs)
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.075


def test_unrelated_short_texts_have_low_similarity(spark):
    pairs = [(f"left {i}", f"right {i}") for i in range(100)]
    assert compute_similarity_errors(spark, Fingerprinter(), pairs).max() < 0.1


def test_long_texts_are_not_truncated(spark):
    prefix = prose(1, 30_000)
    pairs = [
        (f"{prefix} {prose(2, 30_000)}", f"{prefix} {prose(3, 30_000)}"),
        (prefix, prefix),
    ]
    pairs.append((prefix, replace_random_words(prefix, 300, 1)))
    assert np.abs(compute_similarity_errors(spark, Fingerprinter(), pairs)).max() < 0.1


def test_sparse_text_fast_path_matches_direct_probing(spark, monkeypatch):
    docs = documents(spark, {n: prose(n, n) for n in range(40)})
    fingerprinter = Fingerprinter(bins=64)
    fast_path_fingerprint = fingerprinter.fingerprint(docs.text)
    monkeypatch.setattr(fingerprints, "_DIRECT_PROBES", 63)
    assert docs.filter(
        fast_path_fingerprint != fingerprinter.fingerprint(docs.text)
    ).isEmpty()


def test_fingerprints_every_row_from_normalized_words_only(spark):
    rows = [
        *list(generate_edge_case_texts().items())[:200],
        (None, "Same  words"),
        (1, "same words\n"),
        (1, None),
    ]
    result_df = fingerprint_documents(documents(spark, rows))
    hex_rows = result_df.select("text", as_hex(col("fingerprint"))).collect()
    hex_by_text = dict(hex_rows)
    assert len(hex_rows) == len(rows) and len(set(hex_rows)) == len(hex_by_text)
    assert {len(hex_string) for hex_string in hex_by_text.values()} == {256}
    assert (
        hex_by_text[None]
        == hex_by_text[""]
        == hex_by_text[" "]
        != hex_by_text["Same  words"]
    )
    assert hex_by_text["Same  words"] == hex_by_text["same words\n"]
    assert fingerprint_documents(documents(spark, {})).isEmpty()


def test_fingerprint_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    result_df = fingerprint_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
