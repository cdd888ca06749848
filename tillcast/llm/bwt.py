"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge by interleave refinement.

A shard is a cyclic byte string, and its rows are its sorted rotations. Shards are sorted
independently; the merge then reads only their BWTs and never compares suffixes
(Holt and McMillan, 2014). The longest common prefix (LCP) of two adjacent rows is the number of
passes for which they stay in the same block (Egidi and Manzini, 2017). Sorting and merging stop
at ``depth``: the order of rows that share a prefix of that length is unspecified.
"""

from collections.abc import Sequence

import numpy as np

from tillcast.llm.arrays import lengths_to_offsets, find_run_offsets

# Three ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_SYMBOLS = 1 << 16


def transform(shard: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT and the start position of each row, computed by prefix tripling."""
    if len(shard) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    positions = np.arange(len(shard), dtype=np.uint64)
    uint64_words = np.ndarray(
        len(shard), ">u8", np.resize(shard, len(shard) + 8), strides=(1,)
    )
    prefixes = uint64_words.astype(np.uint64) >> 16
    prefix_length = 6
    while True:
        sort_keys = np.sort(prefixes << 16 | positions)
        starts = (sort_keys & 0xFFFF).view(np.int64)
        if prefix_length >= depth:
            return shard[starts - 1], starts
        ranks = np.empty(len(shard), np.uint64)
        ranks[starts] = lengths_to_offsets(sort_keys[1:] >> 16 != sort_keys[:-1] >> 16)
        prefixes = (
            ranks << 32
            | np.roll(ranks, -prefix_length) << 16
            | np.roll(ranks, -2 * prefix_length)
        )
        prefix_length *= 3


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shards' rows in merged order and each row's LCP with the previous row.

    Row indices are global across shards. Given an interleave sorted by the first h symbols,
    stably sorting its rows by their preceding symbol and applying each shard's LF mapping
    gives an interleave sorted by the first h + 1.
    """
    symbols = np.concatenate(bwts)
    lf_mapping = np.empty(len(symbols), np.int64)
    for shard_start, shard_bwt in zip(
        lengths_to_offsets([len(shard_bwt) for shard_bwt in bwts]), bwts
    ):
        lf_mapping[shard_start + np.argsort(shard_bwt, kind="stable")] = (
            shard_start + np.arange(len(shard_bwt))
        )
    counts = np.bincount(symbols)
    symbol_starts = lengths_to_offsets(counts[counts > 0])[:-1]

    interleave = np.arange(len(symbols))
    is_block_start = np.zeros(len(symbols), np.int32)
    passes_since_split = np.zeros(len(symbols), np.int32)
    for _ in range(depth):
        order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave).take(order)
        prev_block_ids = np.cumsum(is_block_start, dtype=np.int32).take(order)
        is_block_start[1:] = prev_block_ids[1:] != prev_block_ids[:-1]
        is_block_start[symbol_starts] = 1
        passes_since_split += is_block_start
        if is_block_start.all():
            return interleave, passes_since_split[0] - passes_since_split
    return interleave, depth - passes_since_split


def find_repeat_intervals(
    text: np.ndarray, depth: int, shard_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array of a text's shards and the offsets of its intervals.

    An interval holds all start positions of one substring of length ``depth``. Shards overlap
    so that each such substring is fully contained in one shard; rows that wrap are dropped.
    """
    stride = shard_symbols - depth + 1
    bwts, positions, valid_masks = [], [], []
    for shard_start in range(0, len(text) - depth + 1, stride):
        shard = text[shard_start : shard_start + shard_symbols]
        symbols, starts = transform(shard, depth)
        bwts.append(symbols)
        positions.append(shard_start + starts)
        valid_masks.append(starts <= len(shard) - depth)
    interleave, lcp = merge(bwts, depth)
    valid_rows = np.flatnonzero(np.concatenate(valid_masks)[interleave])
    return np.concatenate(positions)[interleave[valid_rows]], find_run_offsets(
        np.cumsum(lcp < depth)[valid_rows]
    )
