"""The byte-pair encoding (BPE) merge loop and a cache for its results."""

from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

CACHE_MAX_ENTRIES = 400_000
CACHE_MAX_KEY_LENGTH = 64


def merge_symbols(
    initial_symbols: Iterable[str], get_rank: Callable[[tuple[str, str]], float | None]
) -> list[str]:
    """Merge adjacent symbols until no ranked pair remains: lowest rank first, leftmost on ties.

    Symbols are stored in a doubly linked list and ranked pairs in a min-heap. Stale heap entries
    are skipped when popped (lazy deletion), so a word of any length takes O(n log n).
    """
    symbols: list[str | None] = list(initial_symbols)
    end = len(symbols)
    prev_indices = list(range(-1, end))
    next_indices = list(range(1, end + 1))
    heap = [
        (rank, left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    while heap:
        _, left, (first, second) = heappop(heap)
        right = next_indices[left]
        if symbols[left] != first or symbols[right] != second:
            continue
        merged = symbols[left] = first + second
        symbols[right] = None
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        if (
            prev_idx >= 0
            and (rank := get_rank(pair := (symbols[prev_idx], merged))) is not None
        ):
            heappush(heap, (rank, prev_idx, pair))
        if (
            next_idx < end
            and (rank := get_rank(pair := (merged, symbols[next_idx]))) is not None
        ):
            heappush(heap, (rank, left, pair))
    return list(filter(None, symbols))


class WordCache(dict):
    """A cache that computes values on a miss. Stores only short words and is cleared when full."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: str):
        value = self._compute(word)
        if len(word) <= CACHE_MAX_KEY_LENGTH:
            if len(self) >= CACHE_MAX_ENTRIES:
                self.clear()
            self[word] = value
        return value
