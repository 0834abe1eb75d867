"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as one sorted table.

Each tree indexes a text by a path of min-hashes. Sorting by path makes the leaves under any trie
node contiguous, so a leaf's longest prefix match in its tree is with one of its two neighbours.
A shorter required prefix increases recall, as more similar pairs match in at least one tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm.kernels import apply_kernel, sanitize_text
from ticketgrid.llm.pieces import from_raw_bytes, to_raw_bytes
from ticketgrid.llm.shingles import shingle_hashes


def _path_bytes(n_hashes: int) -> int:
    """Return the size of a path: one byte for the tree index plus two bytes per min-hash."""
    return 1 + 2 * n_hashes


@dataclass(frozen=True)
class LshForest:
    """An LSH forest, defined by its number of `trees` (at most 256) and `depth` in min-hashes."""

    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.trees <= 256 or self.depth < 1:
            raise ValueError("a forest has 1 to 256 trees and a depth of 1 or more")

    def recall(self, similarity: float, prefix: int) -> float:
        """Return the probability that a pair at `similarity` matches to `prefix` in any tree."""
        return 1 - (1 - similarity**prefix) ** self.trees

    def sign(self, text: Column | str, shingle_words: int) -> Column:
        """Return a struct of ``n_shingles`` and the MinHash ``signature`` (concatenated paths)."""
        rng = np.random.default_rng(self.seed)
        permutations = (
            rng.integers(2**32, size=self.trees * self.depth, dtype=np.uint32) | 1
        )

        def kernel(texts: pa.Array) -> pa.Array:
            hashes, bounds = shingle_hashes(texts, shingle_words)
            values = (hashes >> 32).astype(np.uint32)
            permuted = np.empty_like(values)
            min_hashes = np.empty((len(texts), len(permutations)), np.uint16)
            for column, multiplier in enumerate(permutations):
                np.multiply(values, multiplier, out=permuted)
                min_hashes[:, column] = np.minimum.reduceat(permuted, bounds[:-1])
            paths = np.empty(
                (len(texts), self.trees, _path_bytes(self.depth)), np.uint8
            )
            paths[:, :, 0] = np.arange(self.trees)
            paths[:, :, 1:] = min_hashes.view(np.uint8).reshape(
                len(texts), self.trees, -1
            )
            offsets = np.arange(len(texts) + 1) * paths[0].size
            fields = [
                np.diff(bounds),
                from_raw_bytes(paths.ravel(), offsets, pa.binary()),
            ]
            return pa.StructArray.from_arrays(fields, ["n_shingles", "signature"])

        return_type = "struct<n_shingles: bigint, signature: binary>"
        return apply_kernel(sanitize_text(text), lambda: kernel, return_type)

    def matched_leaves(self, signatures: DataFrame, min_prefix: int) -> DataFrame:
        """Sort the leaves and keep those that share at least `min_prefix` min-hashes with another.

        Takes ``node`` and ``signature``; returns ``node``, ``path`` and its longest ``match``.
        Range partitions can split anywhere, so a skewed path is spread over many tasks. A leaf at
        a batch boundary can't be compared with one neighbour, and is assumed to match it in full.
        """
        size = _path_bytes(self.depth)

        def keep_matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for leaves in batches:
                paths = to_raw_bytes(leaves["path"])[0].reshape(-1, size)
                n_bytes = np.logical_and.accumulate(
                    paths[1:] == paths[:-1], axis=1
                ).sum(axis=1)
                prefix_lengths = np.pad(
                    (n_bytes - 1) // 2, 1, constant_values=self.depth
                )
                match = np.maximum(prefix_lengths[:-1], prefix_lengths[1:]).astype(
                    np.int32
                )
                yield leaves.append_column("match", pa.array(match)).filter(
                    match >= min_prefix
                )

        starts = F.explode(F.lit([1 + tree * size for tree in range(self.trees)]))
        path = F.substring("signature", F.col("start"), size).alias("path")
        leaves = (
            signatures.withColumn("start", starts)
            .select("node", path)
            .orderBy("path", "node")
        )
        return leaves.mapInArrow(keep_matched, "node bigint, path binary, match int")

    def branches(self, leaves: DataFrame, prefix: int) -> DataFrame:
        """Return each matched leaf's ``node`` and ``branch`` id (LSH bucket) at depth `prefix`."""
        branch = F.xxhash64(F.substring("path", 1, _path_bytes(prefix)))
        return leaves.filter(F.col("match") >= prefix).select(
            "node", branch.alias("branch")
        )

    def share_branch(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray, prefix: int
    ) -> np.ndarray:
        """Return whether each signature pair, given by index, matches to `prefix` in any tree."""
        paths = to_raw_bytes(signatures)[0].reshape(len(signatures), self.trees, -1)
        rng = np.random.default_rng(0)
        weights = rng.integers(2**64, size=_path_bytes(prefix), dtype=np.uint64)
        unmatched = np.arange(len(left))
        for branches in (paths[:, :, : len(weights)] @ weights).T:
            unmatched = unmatched[
                branches[left[unmatched]] != branches[right[unmatched]]
            ]
            if not len(unmatched):
                break
        matched = np.ones(len(left), dtype=bool)
        matched[unmatched] = False
        return matched
