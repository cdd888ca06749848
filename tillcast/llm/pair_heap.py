"""Apply BPE merges to a single word in O(n log n), using a heap and a linked list."""

from collections.abc import Hashable, Mapping
from heapq import heapify, heappop, heappush

# Maps a pair of symbols to its rank (lowest merges first) and the merged symbol.
Merges = Mapping[tuple[Hashable, Hashable], tuple[int, Hashable]]


def merge_symbols(symbols: list, merges: Merges) -> int:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merge applies.

    Returns the number of merges. ``symbols`` is modified in place: each merged pair is replaced
    by the merged symbol and None. Heap entries are not removed when a neighbour changes; stale
    ones are skipped when popped.
    """
    size, get_merge = len(symbols), merges.get
    merge_at = [*map(get_merge, zip(symbols, symbols[1:])), None]
    heap = [(merge[0], pos) for pos, merge in enumerate(merge_at) if merge]
    heapify(heap)
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        merge = merge_at[left]
        if merge is None or merge[0] != rank:
            continue
        n_merges += 1
        right = next_links[left]
        symbols[left] = merged = merge[1]
        symbols[right] = merge_at[right] = None
        next_links[left] = next_pos = next_links[right]
        prev_links[next_pos] = left
        merge_at[left] = merge = (
            get_merge((merged, symbols[next_pos])) if next_pos < size else None
        )
        if merge:
            heappush(heap, (merge[0], left))
        if (prev_pos := prev_links[left]) >= 0:
            merge_at[prev_pos] = merge = get_merge((symbols[prev_pos], merged))
            if merge:
                heappush(heap, (merge[0], prev_pos))
    return n_merges
