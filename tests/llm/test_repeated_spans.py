"""Test Burrows-Wheeler transform merging and repeated span removal against brute force."""

import os
import random
import re

import numpy as np
import pytest

from tests.llm.made_up import collect_by_id, documents, replace_random_words, prose
from tillcast.llm.bwt import merge, find_repeat_intervals, transform
from tillcast.llm.repeated_spans import remove_repeats


def brute_force_repeated_spans(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple]:
    """Return (spans, kept bytes, kept text) per document, removing windows seen in earlier ones."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[pos : pos + window_size] for pos in range(len(data) - window_size + 1)
        ]
        mask = bytearray(b"k" * len(data))
        for pos, window in enumerate(windows):
            if window in seen:
                mask[pos : pos + window_size] = b"r" * window_size
        seen.update(windows)
        kept_parts = [data[slice(*match.span())] for match in re.finditer(b"k+", mask)]
        text = "".join(part.decode(errors="ignore") for part in kept_parts)
        results[doc_id] = (
            [match.span() for match in re.finditer(b"r+", mask)],
            b"".join(kept_parts),
            text,
        )
    return results


@pytest.mark.parametrize("depth", [1, 7, 20, 50])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\xffxyz"])
def test_merge_sorts_rotations_and_computes_lcp_array(alphabet, depth):
    rng = random.Random(depth)
    texts = [bytes(rng.choices(alphabet, k=size)) for size in (1, 90, 400)]
    texts.append(texts[2][100:300])
    shards = [transform(np.frombuffer(text, np.uint8), depth) for text in texts]
    rotations = [
        (text * (depth + 1))[start : start + depth]
        for text, (_, starts) in zip(texts, shards)
        for start in starts
    ]
    interleave, lcp = merge([symbols for symbols, _ in shards], depth)
    merged = [rotations[index] for index in interleave]
    assert sorted(interleave) == list(range(len(rotations)))
    assert merged == sorted(rotations)
    assert list(lcp) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


def test_intervals_group_equal_substrings_across_shards():
    text = bytes(random.Random(1).choices(b"ab", k=3000))
    suffixes, offsets = find_repeat_intervals(
        np.frombuffer(text, np.uint8), 9, shard_symbols=200
    )
    groups = [
        {text[pos : pos + 9] for pos in interval}
        for interval in np.split(suffixes, offsets[1:-1])
    ]
    assert sorted(suffixes) == list(range(len(text) - 8))
    assert groups == [
        {substring} for substring in sorted({text[pos : pos + 9] for pos in suffixes})
    ]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    passage = prose(1, 80)
    line = prose(2, 6)
    long_text = prose(3, 30_000)
    boundary = "0123456789" * 5
    texts = [
        None,
        "",
        "short",
        "short",
        long_text,
        replace_random_words(long_text, 2_000, 1),
        "a" * 9_000,
        "a" * 70,
    ]
    texts += [
        boundary,
        f"<{boundary}>",
        f"({boundary[:49]})",
        boundary[:25],
        boundary[25:],
        f"{prose(4, 30)} " * 3,
    ]
    texts += [
        f"{start}{'中文😀' * 9}{end}" for start, end in ("éé", "ũè", "😀😁", "a😂")
    ]
    texts += [passage] * 9 + [
        replace_random_words(passage, seed % 9, seed) for seed in range(25)
    ]
    texts += [
        f"{prose(seed, 9)} {passage} {prose(-seed, seed % 5)}" for seed in range(50, 90)
    ]
    texts += [
        f"{prose(seed, 3)} {line} {prose(seed + 500, 3)}" for seed in range(100, 400)
    ]
    return dict(zip(random.Random(0).sample(range(-900, 900), len(texts)), texts))


@pytest.mark.parametrize("window", [50, 17])
def test_remove_repeats_matches_brute_force(spark, corpus, window):
    result_df = remove_repeats(documents(spark, corpus), window)
    assert collect_by_id(
        result_df, "spans", "kept_bytes", "kept_text"
    ) == brute_force_repeated_spans(corpus, window)
    assert set(collect_by_id(result_df, "start").values()) == {"clash"}


def test_splitting_skewed_anchors_preserves_results(spark, as_on_a_cluster, corpus):
    result_df = remove_repeats(documents(spark, corpus), crowd=3)
    assert collect_by_id(
        result_df, "spans", "kept_bytes", "kept_text"
    ) == brute_force_repeated_spans(corpus, 50)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], {}),
        (
            [(None, "x" * 60), *[(1, "x" * 60)] * 2, (2, "a"), (2, "y")],
            {1: "x" * 60, 2: "y"},
        ),
    ],
)
def test_remove_repeats_deduplicates_by_doc_id(spark, rows, kept):
    assert collect_by_id(remove_repeats(documents(spark, rows)), "kept_text") == kept
