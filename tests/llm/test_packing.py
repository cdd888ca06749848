"""Test that packing preserves all tokens, respects sequence capacity and needs little padding."""

import random
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import CLUSTER_LIKE_CONF, session_settings
from tests.llm.made_up import (
    documents,
    generate_edge_case_texts,
    with_conflicting_columns,
)
from tests.llm.test_tokens import (
    BPE_FILE,
    NULL_AND_DUPLICATE_ID_ROWS,
    unpack_token_ids,
    get_reference_token_ids,
)
from tillcast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    find_best_fill,
    pack_pieces,
    plan_sequences,
)


@pytest.mark.parametrize("seed", range(20))
@pytest.mark.parametrize("spare_short", [True, False])
def test_best_fill_matches_brute_force_subset_sum(seed, spare_short):
    rng = random.Random(seed)
    lengths = rng.choices(range(5, 40), k=9)
    capacity = rng.randrange(90)
    subsets = (subset for size in range(10) for subset in combinations(lengths, size))
    best_fill = find_best_fill(Counter(lengths), capacity, spare_short)
    assert best_fill <= Counter(lengths)
    assert sum(best_fill.elements()) == max(
        total for total in map(sum, subsets) if total <= capacity
    )


def test_plan_finds_full_sequences_missed_by_best_fit():
    # Best-fit decreasing starts with 5 + 4, which leaves unused capacity.
    length_counts = {5: 10**9, 4: 10**9, 3: 3 * 10**9, 2: 10**9}
    assert sum(count for _, count in plan_sequences(length_counts, 10)) == 2 * 10**9


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@pytest.mark.parametrize("seed", range(10))
def test_plan_is_valid_and_no_worse_than_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 1024 + 1 for _ in range(400)]
    plan = plan_sequences(Counter(lengths), 1024)
    packed_lengths = [
        length for pattern, count in plan for length in [*pattern.elements()] * count
    ]
    assert sorted(packed_lengths) == sorted(lengths)
    assert max(sum(pattern.elements()) for pattern, _ in plan) <= 1024
    assert sum(count for _, count in plan) <= best_fit_decreasing(lengths, 1024)


@pytest.mark.parametrize("capacity", [16, 1024])
def test_documents_can_be_reconstructed_from_sequences(
    spark, as_on_a_cluster, capacity
):
    texts = generate_edge_case_texts()
    packed_df = pack_pieces(
        chunk_documents(documents(spark, texts), BPE_FILE, capacity), capacity
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = {doc_id: [] for doc_id in texts}
    for row in sorted(packed_df.collect()):
        assert row.start == len(reconstructed[row.doc_id])
        assert row.length == capacity or row.piece == 0
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == {
        doc_id: [*ids, 2] for doc_id, ids in get_reference_token_ids(texts).items()
    }

    total_tokens = sum(map(len, reconstructed.values()))
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) <= capacity
    assert len(sequences) <= 1.01 * total_tokens / capacity + 1


def test_packing_is_independent_of_partitioning_and_cluster_config(spark):
    chunks_df = spark.range(5000).selectExpr(
        "id AS doc_id", "0 AS piece", "id * id % 9 + 1 AS length"
    )
    expected = sorted(pack_pieces(chunks_df, 16).collect())
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": 3}
    ):
        assert sorted(pack_pieces(chunks_df.repartition(5), 16).collect()) == expected


def test_chunks_with_invalid_lengths_are_unassigned(spark):
    rows = [(1, 0, 6), (1, 0, 6), (None, None, 4), (2, 0, 11), (3, 0, 0), (4, 0, None)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, number int, tokens long")
    chunks_df = with_conflicting_columns(chunks_df).withColumns(
        {"piece": chunks_df.number, "length": chunks_df.tokens}
    )
    packed_rows = (
        pack_pieces(chunks_df, 10)
        .select("length", "sequence_id", "offset", "rank")
        .collect()
    )
    assert Counter(map(tuple, packed_rows)) == Counter(
        [(6, 0, 0, "clash"), (4, 0, 6, "clash"), (6, 1, 0, "clash")]
        + [(length, None, None, "clash") for length in (11, 0, None)]
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [([], {}), (NULL_AND_DUPLICATE_ID_ROWS, {1: "twice", 2: "omega"})]
)
def test_each_id_is_packed_once(spark, rows, kept):
    packed_rows = pack_pieces(
        chunk_documents(documents(spark, rows), BPE_FILE)
    ).collect()
    assert sorted((r.doc_id, unpack_token_ids(r.ids)[:-1]) for r in packed_rows) == [
        *get_reference_token_ids(kept).items()
    ]
