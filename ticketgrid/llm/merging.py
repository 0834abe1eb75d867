"""Byte-pair encoding: merge the lowest-ranked adjacent pair, leftmost first, until none is left.

Each word's pairs are kept in a heap and its symbols in a linked list, so even a word with millions
of symbols takes only ``n log n`` steps. Words of typical length are merged in vectorized batches,
with their heaps and lists stored in arrays, which is ten times as fast as one word at a time.
"""

from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

# Sentinel for a position with no symbol. It never matches a merge rule.
EMPTY = -1

# Each word is padded to the smallest of these widths that exceeds its length.
_WIDTHS = (8, 16, 32, 64)
# A heap entry packs the rank, position in the row and rule index, so it sorts in that order.
_RULE_BITS = 24
_NO_PAIR = np.iinfo(np.int64).max


class MergeRule(NamedTuple):
    """A rule merging two symbols into one. Symbols are integer ids, and lower ranks merge first."""

    left: int
    right: int
    merged: int
    rank: int


class BpeMerger:
    """Applies a vocabulary's BPE merge rules."""

    def __init__(self, rules: Iterable[MergeRule]):
        self._rules = {(rule.left, rule.right): rule for rule in rules}
        columns = np.array(list(self._rules.values()), dtype=np.int64).T
        self._pairs = pd.Index(columns[0] << 32 | columns[1])
        self._merged, self._ranks = columns[2:].copy()

    def merge(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Merge each word's symbols in place and return the number of merges per word.

        The merged symbol replaces the left symbol, and the right position is set to `EMPTY`.
        """
        lengths = np.diff(bounds)
        n_merges = np.zeros_like(lengths)
        buckets = np.searchsorted(_WIDTHS, lengths, side="right")
        for bucket, width in enumerate(_WIDTHS):
            words = np.flatnonzero((buckets == bucket) & (lengths > 1))
            mask = np.arange(width) < lengths[words, None]
            positions = (bounds[words, None] + np.arange(width))[mask]
            rows = np.full(mask.shape, EMPTY)
            rows[mask] = symbols[positions]
            n_merges[words] = self._merge_side_by_side(rows)
            symbols[positions] = rows[mask]
        for word in np.flatnonzero(buckets == len(_WIDTHS)):
            word_slice = slice(bounds[word], bounds[word + 1])
            word_symbols = [*symbols[word_slice].tolist(), EMPTY]
            n_merges[word] = self._merge_alone(word_symbols)
            symbols[word_slice] = word_symbols[:-1]
        return n_merges

    def _merge_alone(self, symbols: list[int]) -> int:
        """Merge a single word. Its trailing `EMPTY` also acts as the start sentinel at index -1."""
        get_rule = self._rules.get
        pair_rules = enumerate(map(get_rule, pairwise(symbols)))
        heap = [(rule.rank, left) for left, rule in pair_rules if rule]
        heapify(heap)
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_pos[left]
            rule = get_rule((symbols[left], symbols[right]))
            if not rule or rule.rank != rank:
                continue
            symbols[left], symbols[right] = rule.merged, EMPTY
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            n_merges += 1
            for pos in (prev_pos[left], left):
                if pos >= 0 and (
                    rule := get_rule((symbols[pos], symbols[next_pos[pos]]))
                ):
                    heappush(heap, (rule.rank, pos))
        return n_merges

    def _merge_side_by_side(self, rows: np.ndarray) -> np.ndarray:
        """Merge a batch of `EMPTY`-terminated words, one per row, with one merge per word per step.

        Each heap is a tournament tree with one leaf per pair and the minimum at node 1. Changed
        pairs are overwritten in their leaves, so there are no stale entries.
        """
        n_words, width = rows.shape
        symbols = rows.reshape(-1)
        all_positions = np.arange(rows.size)
        next_pos = np.roll(all_positions, -1)
        prev_pos = np.roll(all_positions, 1)

        def pack_entries(positions: np.ndarray) -> np.ndarray:
            rules = self._pairs.get_indexer(
                symbols[positions] << 32 | symbols[next_pos[positions]]
            )
            priority = self._ranks[rules] * width + (positions & width - 1)
            return np.where(rules < 0, _NO_PAIR, priority << _RULE_BITS | rules)

        heaps = np.empty((2 * width, n_words), dtype=np.int64)
        heaps[width:] = pack_entries(all_positions).reshape(rows.shape).T
        for node in range(width - 1, 0, -1):
            heaps[node] = np.minimum(heaps[2 * node], heaps[2 * node + 1])
        flat_heaps = heaps.reshape(-1)
        n_merges = np.zeros(n_words, dtype=np.int64)
        while len(words := np.flatnonzero(heaps[1] != _NO_PAIR)):
            min_entries = heaps[1, words]
            left = words * width + (min_entries >> _RULE_BITS & width - 1)
            right = next_pos[left]
            symbols[left], symbols[right] = (
                self._merged[min_entries & 2**_RULE_BITS - 1],
                EMPTY,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            n_merges[words] += 1

            changed = np.concatenate([prev_pos[left], left, right])
            word = changed // width
            node = width + (changed & width - 1)
            flat_heaps[node * n_words + word] = pack_entries(changed)
            for _ in range(width.bit_length() - 1):
                node >>= 1
                child = 2 * n_words * node + word
                min_child = np.minimum(flat_heaps[child], flat_heaps[child + n_words])
                flat_heaps[node * n_words + word] = min_child
        return n_merges
