"""A suffix array over one shard of word codes, with vectorized construction and search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from registrum.llm.support.arrays import concat_ranges, run_start_mask, stable_argsort

# End-of-text code. It never matches any code, including itself.
SENTINEL = 0


@dataclass(frozen=True)
class Matches:
    """Query suffixes whose first ``length`` codes match, each with its suffix array range."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, mask: np.ndarray) -> "Matches":
        return Matches(
            self.length, self.suffixes[mask], self.low[mask], self.high[mask]
        )


class SuffixArray:
    """The suffixes of ``codes`` in lexicographic order. ``codes`` must end with ``SENTINEL``."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = _sort_suffixes(codes)

    def search(self, query: np.ndarray) -> Iterator[Matches]:
        """Binary-search all suffixes of ``query``, yielding matches for each successive length."""
        suffixes = np.flatnonzero(query != SENTINEL)
        full_range = np.zeros_like(suffixes), np.full_like(suffixes, len(self.order))
        matches = Matches(0, suffixes, *full_range)
        while len(matches.suffixes):
            matches = matches.only(query[matches.suffixes + matches.length] != SENTINEL)
            targets = query[matches.suffixes + matches.length]
            low = self._first_at_least(
                targets, matches.length, matches.low, matches.high
            )
            high = self._first_at_least(targets + 1, matches.length, low, matches.high)
            matches = Matches(matches.length + 1, matches.suffixes, low, high).only(
                low < high
            )
            if len(matches.suffixes):
                yield matches

    def occurrences(
        self, matches: Matches
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions and counts of the distinct phrases, and each match's phrase id."""
        lows, first_indices, phrase_ids = np.unique(
            matches.low, return_index=True, return_inverse=True
        )
        counts = matches.high[first_indices] - lows
        return self.order[concat_ranges(lows, counts)], counts, phrase_ids

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.codes[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers), re-sorting only those still tied."""
    order = np.flatnonzero(codes != SENTINEL)
    order = order[stable_argsort(codes[order])]
    # Each sentinel has a unique negative rank, so comparisons never continue past one.
    rank = np.arange(-len(codes), 0)
    tied = np.arange(len(order))
    keys = codes[order]
    depth = 1
    while len(tied):
        is_start = run_start_mask(keys)
        rank[order[tied]] = np.maximum.accumulate(np.where(is_start, tied, 0))
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        suffixes = order[tied]
        keys = rank[suffixes] * (2 * len(codes)) + rank[suffixes + depth]
        key_order = keys.argsort()
        order[tied], keys, depth = suffixes[key_order], keys[key_order], 2 * depth
    return order
