"""A suffix array over one shard's word ids, with vectorised multi-pattern search."""

from collections.abc import Iterator

import numpy as np


class SuffixArray:
    """A suffix array whose `order` sorts the suffixes of `ids` by at least their first `depth` ids.

    Word ids are positive. Every document, including the last, must end with a 0 sentinel.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids = ids
        self.order = _sort_suffixes(ids, depth)

    def _first_above(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose id at `offset` exceeds the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_greater = self.ids[self.order[middle] + offset] > targets[active]
            high[active[is_greater]] = middle[is_greater]
            low[active[~is_greater]] = middle[~is_greater] + 1
            active = active[low[active] < high[active]]
        return low

    def matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find prefix matches for the suffixes of `query` at the ascending offsets in `starts`.

        In the query, -1 terminates each text and represents words missing from the shard. Yields
        ``(length, starts, positions)`` in ascending order of length: the query suffixes that share
        a prefix of `length` words (at least their `min_lengths`), and that prefix's positions in
        the shard. A match may be omitted if it is contained in a longer match from the same text.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.ids))
        length = 0
        while len(starts):
            word_ids = query[starts + length]
            next_low = self._first_above(low, high, length, word_ids - 1)
            next_high = self._first_above(next_low, high, length, word_ids)
            n_matches = high - low
            n_extended = next_high - next_low
            meets_min_length = length >= min_lengths
            # A suffix is redundant if the preceding suffix's matches cover all its occurrences.
            is_covered = np.append(
                False, (np.diff(starts) == 1) & (n_extended[:-1] == n_matches[1:])
            )
            is_redundant = meets_min_length & is_covered
            to_emit = np.flatnonzero(
                meets_min_length & ~is_redundant & (n_extended < n_matches)
            )
            if len(to_emit):
                to_emit = to_emit[np.argsort(low[to_emit], kind="stable")]
                for group in np.split(
                    to_emit, np.flatnonzero(np.diff(low[to_emit])) + 1
                ):
                    yield length, starts[group], self.order[
                        low[group[0]] : high[group[0]]
                    ]
            is_active = (n_extended > 0) & ~is_redundant
            starts = starts[is_active]
            min_lengths = min_lengths[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length += 1


def _sort_suffixes(ids: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied on each pass."""
    size = len(ids)
    bits_per_id = max(int(ids.max()).bit_length(), 1)
    prefix_length = max(min(63 // bits_per_id, depth), 1)
    padded = np.pad(ids, (0, prefix_length))
    keys = np.zeros(size, dtype=np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_id
        keys |= padded[offset : offset + size]
    order = np.empty(size, dtype=np.int64)
    ranks = np.zeros(size + 1, dtype=np.int64)
    slots = suffixes = np.arange(size)
    while True:
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        order[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        if prefix_length >= depth or not is_tied.any():
            return order
        ranks[suffixes] = (
            np.maximum.accumulate(np.where(is_boundary[:-1], slots, 0)) + 1
        )
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
