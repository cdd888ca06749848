"""Test ProbMinHash, near-duplicate clustering and connected components against brute force."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import session_settings
from tests.llm.made_up import (
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    words,
)
from tillcast.llm import near_duplicates
from tillcast.llm.components import connected_components
from tillcast.llm.near_duplicates import MinHashSettings, near_duplicate_classes
from tillcast.llm.prob_minhash import Shingles
from tillcast.settings import MAX_TASK_ROWS
from tillcast.sources.files import short_lived_tables


def count_shingles(text: str | None, size: int = 5) -> Counter:
    tokens = (text or "").lower().split()
    return Counter(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    )


def probability_jaccard(left: Counter, right: Counter) -> float:
    if not left.keys() & right.keys():
        return 0.0
    x, y = np.array([(left[key], right[key]) for key in left | right]).T
    weight_pair_counts = Counter(zip(x[x * y > 0], y[x * y > 0]))
    return sum(
        n / np.maximum(x / a, y / b).sum() for (a, b), n in weight_pair_counts.items()
    )


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations(texts, 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(counts[a], counts[b]) > 0.8 - 1e-12
    ]
    return brute_force_components(texts, similar_pairs)


@pytest.mark.parametrize("seed", range(6))
def test_signatures_estimate_probability_jaccard(seed):
    rng = random.Random(seed)
    vocabulary = words(seed, 4 + 30 * seed)
    texts = [" ".join(rng.choices(vocabulary, k=20 + 60 * seed)) for _ in range(2)]
    expected = probability_jaccard(*(count_shingles(text, 1) for text in texts))
    shingles = Shingles.of(pa.array(texts), 1)
    left, right = shingles.signatures(4096)
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert np.mean(left == right) == pytest.approx(expected, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = ["", "two words", prose(1, 3000), "again " * 50]
    batch_signatures = Shingles.of(pa.array(texts), 5).signatures(64)
    individual_signatures = [
        Shingles.of(pa.array([text]), 5).signatures(64)[0] for text in texts
    ]
    assert np.array_equal(batch_signatures, individual_signatures)


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    base = prose(1, 150)
    passage = prose(2, 70)
    long_text = prose(3, 40_000)
    texts = [
        None,
        "",
        " \n",
        "so short",
        "So  SHORT",
        "too short",
        long_text,
        replace_random_words(long_text, 300, 1),
    ]
    texts += [base] * 20 + [
        replace_random_words(base, 1 + seed % 6, seed) for seed in range(70)
    ]
    texts += [f"{passage} {prose(100 + seed, 4 + seed)}" for seed in range(40)]
    texts += [prose(seed, 60) for seed in range(200, 240)]
    chain_words = words(4, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # Pairs exactly at the threshold, just below it, and with equal shingles but different weights.
    texts += [prose(5, 44), prose(5, 54), prose(6, 44), prose(6, 55)]
    texts += [f"{prose(7, 30)} {'la ' * 5}", f"{prose(7, 30)} {'la ' * 60}"]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def test_clusters_match_brute_force(spark, corpus):
    actual = collect_by_id(
        near_duplicate_classes(documents(spark, corpus)), "class_id", "kept"
    )
    assert actual == {
        doc_id: (min_id, min_id == doc_id)
        for doc_id, min_id in brute_force_clusters(corpus).items()
    }


def test_clusters_match_brute_force_with_small_tiles_and_split_keys(
    spark, as_on_a_cluster, corpus
):
    clusters_df = near_duplicate_classes(
        documents(spark, corpus), MinHashSettings(tile_texts=4)
    )
    assert collect_by_id(clusters_df, "class_id") == brute_force_clusters(corpus)


def test_shared_passage_does_not_cause_quadratic_comparisons(spark):
    passage = prose(1, 100)
    texts = {n: f"{passage} own{n} {prose(1000 + n, 4 + n % 60)}" for n in range(3000)}
    with mock.patch.object(
        near_duplicates, "_tiles", side_effect=near_duplicates._tiles
    ) as tiles_spy:
        with short_lived_tables(spark):
            clusters_df = near_duplicate_classes.__wrapped__(documents(spark, texts))
            assert clusters_df.filter("kept").count() == 1 + sum(
                n % 60 > 14 for n in texts
            )
            assert tiles_spy.call_args_list[1].args[0].count() < 10


@pytest.mark.parametrize(
    ("rows", "classes"),
    [
        ([], {}),
        (
            [(None, "b"), (1, "a"), (1, "b"), (2, "b"), (2, "b"), (3, "a")],
            {1: 1, 2: 1, 3: 3},
        ),
    ],
)
def test_assigns_each_id_to_one_cluster(spark, rows, classes):
    assert (
        collect_by_id(near_duplicate_classes(documents(spark, rows)), "class_id")
        == classes
    )


def test_connected_components_merge_across_small_tasks(spark):
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1000, leaf) for leaf in range(900, 1100)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    rng.shuffle(edges)
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    with session_settings(spark, {MAX_TASK_ROWS.key: 60}):
        result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_by_id(result_df, "component") == {
        n: min_id for n, min_id in expected.items() if n != min_id
    }
