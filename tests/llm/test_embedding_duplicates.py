"""Test small-world graph search and the resulting connected components against brute force."""

import numpy as np
import pytest

from tests.llm.made_up import collect_by_id, with_conflicting_columns
from tests.llm.test_near_duplicates import brute_force_components
from tillcast.llm.embedding_duplicates import GraphSettings, Shard, embedding_components

RESULT_COLUMNS = ("n_links", "component_id", "kept")


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_audit_increases_beam_width_when_recall_is_low():
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    settings = GraphSettings(degree=6, first_beam=1)
    original_shard = Shard.build(np.arange(3000), np.ones(3000), vectors, settings)
    shard = Shard.from_bytes(original_shard.to_bytes())
    queries = rotate_to_cosine(shard.vectors[:1000], 0.951, rng)

    def compute_recall(beam_width: int) -> float:
        return (
            sum(
                np.sum(a == b) for a, b in shard.graph.search(queries, beam_width, 0.95)
            )
            / 1000
        )

    assert len(shard.graph.layers) > 2
    assert (
        compute_recall(1) < 0.5
        and compute_recall(shard.beam) > 0.9
        and shard.beam < 1000
    )


def test_edge_counts_and_components_match_brute_force(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(1200, 32)))
    chain = [base[:1]]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    dense_cluster = rotate_to_cosine(np.repeat(base[1:2], 700, axis=0), 0.976, rng)
    above_threshold = rotate_to_cosine(base[100:200], 0.950001, rng)
    below_threshold = rotate_to_cosine(base[200:300], 0.949999, rng)
    duplicates = np.repeat(base[[100, 500]], 40, axis=0)
    vectors = np.vstack(
        [
            base,
            *chain[1:],
            dense_cluster,
            above_threshold,
            below_threshold,
            duplicates,
            3 * above_threshold[:9],
        ]
    )
    rng.shuffle(vectors)

    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    expected_components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = embedding_components(
        create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    )
    assert result_df.first().audited_recall >= 0.95
    assert collect_by_id(result_df, *RESULT_COLUMNS) == {
        node: (adjacency[node].sum() - 1, min_id, min_id == node)
        for node, min_id in expected_components.items()
    }


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, -np.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (20, [1.0, 1.0, 0.0]),
        (21, [-1.0, -1.0]),
    ]
    rows += [
        (30, [1e300, 1e300]),
        (31, [1e-300, 1e-300]),
        (32, [1.0, 1.0]),
        (32, [1.0, 1.0]),
    ]
    rows += [(40, [2.0]), (41, [5.0])]
    expected = {node: (0, node, True) for node in (*range(14), 20, 21)}
    expected |= {30: (2, 30, True), 31: (2, 30, False), 32: (2, 30, False)}
    expected |= {40: (1, 40, True), 41: (1, 40, False)}
    assert (
        collect_by_id(
            embedding_components(create_embeddings_df(spark, rows)), *RESULT_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(5, [1.0, 2.0])]])
def test_empty_and_single_row_inputs_have_no_edges(spark, rows):
    actual = collect_by_id(
        embedding_components(create_embeddings_df(spark, rows)), *RESULT_COLUMNS
    )
    assert actual == {node: (0, node, True) for node, _ in rows}
