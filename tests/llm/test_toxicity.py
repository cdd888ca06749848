"""Test the block-max index against brute force, and toxicity scoring on held-out documents."""

import random
from unittest import mock

import numpy as np
import pytest

from tests.llm.made_up import collect_by_id, documents, prose, words
from tillcast.llm.arrays import lengths_to_offsets
from tillcast.llm.block_max import BlockMaxIndex, SparseVectors
from tillcast.llm.calibration import Calibration
from tillcast.llm.toxicity import ToxicitySettings, score_toxicity

# Synthetic insults used as test data.
INSULTS = ["Grobnar", "skwelp,", "drizgut!", "fyxwort"]
LABELS_SCHEMA = "doc_id long, toxic int"


def abusive(seed: int, count: int) -> str:
    rng = random.Random(seed)
    tokens = words(seed, count)
    for pos in rng.sample(range(count), 2 + count // 60):
        tokens[pos] = rng.choice(INSULTS)
    return " ".join(tokens)


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(dense)
    return SparseVectors(
        terms, dense[rows, terms], lengths_to_offsets((dense > 0).sum(axis=1))
    )


@pytest.mark.parametrize("size", [3, 700])
def test_index_returns_exact_top_k_and_breaks_ties_by_row_order(size):
    rng = np.random.default_rng(size)
    dense = (
        rng.integers(1, 5, (size + 200, 60)) / 4 * (rng.random((size + 200, 60)) < 0.04)
    )
    dense[np.arange(len(dense)), rng.integers(60, size=len(dense))] = 1
    indexed, queries = dense[:size], dense[size:]
    neighbors, scores = BlockMaxIndex(to_sparse_vectors(indexed), 60).nearest(
        to_sparse_vectors(queries), 5
    )

    all_scores = np.pad(queries @ indexed.T, ((0, 0), (0, 5)))
    top_k = np.argsort(-all_scores, axis=1, kind="stable")[:, :5]
    assert np.array_equal(scores, np.take_along_axis(all_scores, top_k, axis=1))
    assert np.array_equal(neighbors, np.where(scores > 0, top_k, -1))


def test_index_prunes_blocks_that_cannot_reach_top_k():
    topic_vectors = np.repeat(np.eye(20), 64, axis=0) + 0.01
    index = BlockMaxIndex(to_sparse_vectors(topic_vectors), 20)
    with mock.patch.object(index, "_score", wraps=index._score) as score_spy:
        index.nearest(to_sparse_vectors(topic_vectors[[64 * 7]]), 5)
    assert [call.args[1].tolist() for call in score_spy.call_args_list] == [[7]]


def test_calibration_recovers_known_parameters():
    scores = np.linspace(-2, 2, 41)
    probs = Calibration(3.0, -1.0).probability(scores)
    labels = np.repeat([True, False], 41)
    counts = 10_000 * np.append(probs, 1 - probs)
    fitted = Calibration.fit(np.tile(scores, 2), labels, counts)
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -1), abs=0.01)


@pytest.mark.parametrize("max_examples", [20_000, 200])
def test_classifies_unlabeled_documents(spark, max_examples):
    texts = {n: (abusive if n % 7 == 0 else prose)(n, 20 + n % 300) for n in range(700)}
    texts |= {700: f"{prose(1, 20_000)} {abusive(1, 9_000)}", 701: prose(2, 30_000)}
    texts |= {702: None, 703: "", 704: "?!", 707: texts[7]}
    labels_df = spark.createDataFrame(
        [(n, int(n % 7 == 0)) for n in range(400)], LABELS_SCHEMA
    )

    settings = ToxicitySettings(max_examples=max_examples)
    results = collect_by_id(
        score_toxicity(documents(spark, texts), labels_df, settings),
        "score",
        "evidence",
    )

    assert {n for n in texts if results[n][0] >= 0.5} == {
        n for n in texts if n % 7 == 0
    }
    assert all(0 <= score <= 1 for score, _ in results.values())
    assert results[707] == results[7] and results[702] == results[703]
    evidence = results[490][1]
    assert all(
        neighbor.doc_id < 400 and neighbor.toxic == (neighbor.doc_id % 7 == 0)
        for neighbor in evidence
    )
    assert (
        evidence == sorted(evidence, key=lambda neighbor: -neighbor.cosine)
        and evidence[0].toxic
    )


def test_toxic_near_duplicates_do_not_make_benign_terms_toxic(spark):
    benign_text = " ".join(f"term{n}x" for n in range(80))
    texts = {n: (abusive if n % 7 == 0 else prose)(n, 100) for n in range(300)}
    texts |= {n: f"{benign_text} grobnar skwelp {n}" for n in range(700, 1400, 7)}
    labels_df = spark.createDataFrame(
        [(n, int(n % 7 == 0)) for n in texts], LABELS_SCHEMA
    )
    scores = collect_by_id(
        score_toxicity(documents(spark, texts | {2000: benign_text}), labels_df),
        "score",
    )
    assert scores[2000] < 0.5 < scores[700]


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [
        ([], False),
        ([(1, None), (None, 1), (99, 1)], False),
        ([(1, 0)], False),
        ([(1, 0), (1, 1)], True),
    ],
)
def test_scoring_handles_edge_case_labels_and_ids(spark, labels, toxic):
    docs_df = documents(
        spark, [(1, "some text"), (1, "some text"), (None, "more"), (2, None)]
    )
    scores = score_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert [row.score >= 0.5 for row in scores] == [toxic] * 4


def test_empty_corpus_produces_no_scores(spark):
    assert score_toxicity(
        documents(spark, {}), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    ).isEmpty()
