"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DISCOUNT = 0.75


def _apply_discount(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.maximum(counts - _DISCOUNT, 0) / np.maximum(totals, 1)


def _collect_symbol_arrays(sums: DataFrame, n_symbols: int) -> np.ndarray:
    """Collect `sums` as a dense array, one row per value column. The first column is the symbol."""
    symbols, *columns = (column.to_numpy() for column in sums.toArrow().columns)
    dense = np.zeros((len(columns), n_symbols))
    dense[:, symbols] = columns
    return dense


@dataclass(frozen=True)
class ClassBigramModels:
    """``P(symbol | previous) = seen + leftover[previous] * backoff[symbol]``, one row per class.

    `seen` holds the discounted probabilities of `bigrams`, which are sorted and encoded as
    ``previous * n_symbols + symbol``. A trailing zero is the sentinel for all other bigrams.
    """

    bigrams: np.ndarray
    seen: np.ndarray
    leftover: np.ndarray
    backoff: np.ndarray

    @classmethod
    def fit(
        cls, counts: DataFrame, n_symbols: int, max_bigrams: int, wildcard: int = -1
    ) -> Self:
        """Fit on materialized counts, one row per bigram: ``previous``, ``symbol``, ``n0``, ``n1``.

        Totals and continuation counts cover every bigram. The `max_bigrams` most frequent keep an
        explicit probability, and the remaining mass goes to the backoff distribution. The
        `wildcard` symbol represents a different word each time, so each use is a new context.
        """
        totals = _collect_symbol_arrays(
            counts.groupBy("previous").sum("n0", "n1"), n_symbols
        )
        has_wildcard = (F.col("previous") == wildcard) | (F.col("symbol") == wildcard)
        freqs = [F.col("n0"), F.col("n1"), F.col("n0") + F.col("n1")]
        contexts = [
            F.sum(F.when(has_wildcard, n).otherwise(F.least(n, F.lit(1))))
            for n in freqs
        ]
        continuations = _collect_symbol_arrays(
            counts.groupBy("symbol").agg(*contexts), n_symbols
        )
        per_class = continuations[:2]
        pooled = continuations[2]
        pooled_probs = (pooled + 1) / (pooled.sum() + n_symbols)
        backoff = _apply_discount(per_class, per_class.sum(axis=1, keepdims=True))
        backoff += (1 - backoff.sum(axis=1, keepdims=True)) * pooled_probs

        bigram_id = F.col("previous").cast("long") * n_symbols + F.col("symbol")
        top_k = counts.select(bigram_id.alias("bigram"), "n0", "n1")
        top_k = top_k.orderBy(F.desc(F.col("n0") + F.col("n1")), "bigram").limit(
            max_bigrams
        )
        bigrams, *top_counts = (
            column.to_numpy() for column in top_k.toArrow().sort_by("bigram")
        )
        previous = bigrams // n_symbols
        probs = _apply_discount(np.array(top_counts), totals[:, previous])
        backoff_weights = 1 - np.array(
            [np.bincount(previous, row, n_symbols) for row in probs]
        )
        bigrams, probs = np.append(bigrams, n_symbols**2), np.pad(
            probs, [(0, 0), (0, 1)]
        )
        return cls(bigrams, probs, backoff_weights, backoff)

    def probabilities(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the probability of each symbol given its predecessor, one row per class."""
        bigram_ids = previous.astype(np.int64) * self.backoff.shape[1] + symbols
        indices = np.searchsorted(self.bigrams, bigram_ids)
        probs = self.seen[:, np.where(self.bigrams[indices] == bigram_ids, indices, -1)]
        return probs + self.leftover[:, previous] * self.backoff[:, symbols]
