"""Hash word shingles to 64 bits and compute exact Jaccard similarity between shingle sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from ticketgrid.llm.kernels import apply_kernel, sanitize_text
from ticketgrid.llm.pieces import (
    NON_WHITESPACE_BYTES,
    as_list,
    lengths_to_offsets,
    split_words,
)

SHINGLE_WORDS = 5

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_ELEMENTS = 2**21


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `shingle_size`-word shingle, and each text's offsets into them.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `shingle_size` words,
    including an empty one, produces a single shingle.
    """
    words = split_words(pc.utf8_lower(texts), NON_WHITESPACE_BYTES)
    distinct_hashes = map(xxh3_64_intdigest, as_list(words.distinct.cast(pa.binary())))
    pad_lengths = np.maximum(shingle_size - words.counts, 0)
    word_hashes = np.fromiter(distinct_hashes, np.uint64)[words.codes]
    word_hashes = np.insert(word_hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
    rolling_hashes = word_hashes.copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes[:-shift] += word_hashes[shift:]
    lengths = words.counts + pad_lengths
    cross_boundary_indices = np.cumsum(lengths)[:, None] - np.arange(1, shingle_size)
    return np.delete(
        rolling_hashes, cross_boundary_indices.ravel()
    ), lengths_to_offsets(lengths - shingle_size + 1)


def min_shingle_hash(text: Column | str) -> Column:
    """Return one MinHash value. Two texts collide with probability equal to their Jaccard index."""

    def kernel(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, SHINGLE_WORDS)
        return pa.array(np.minimum.reduceat(hashes, offsets[:-1]).view(np.int64))

    return apply_kernel(sanitize_text(text), lambda: kernel, "bigint")


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the text's distinct shingle hashes as an array."""

    def kernel(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, shingle_size)
        sorted_hashes = map(np.sort, np.split(hashes, offsets[1:-1]))
        sets = [
            row[np.append(True, row[1:] != row[:-1])].view(np.int64)
            for row in sorted_hashes
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    return apply_kernel(sanitize_text(text), lambda: kernel, "array<bigint>")


def jaccard_matrix(sets: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise Jaccard similarities between the shingle sets indexed by `left` and `right`.

    Intersection sizes are a product of membership matrices. Shingles that occur in the same sets,
    as in a shared passage, collapse into one weighted column. Unshared shingles get no column.
    """
    hashes = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy()
    order = np.argsort(hashes)
    hashes = hashes[order]
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    doc_freqs = np.diff(starts, append=len(hashes))
    random_keys = np.random.default_rng(0).integers(
        2**64, size=len(sets), dtype=np.uint64
    )
    is_shared = doc_freqs > 1
    membership_hashes = np.add.reduceat(random_keys[set_ids], starts)[is_shared]
    _, first_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    starts = starts[is_shared][first_indices]
    doc_freqs = doc_freqs[is_shared][first_indices]

    intersection_sizes = np.zeros((len(left), len(right)))
    chunk_size = max(_MAX_MATRIX_ELEMENTS // len(sets), 1)
    for columns in (
        slice(start, start + chunk_size) for start in range(0, len(weights), chunk_size)
    ):
        counts = doc_freqs[columns]
        entry_indices = np.repeat(
            starts[columns] - lengths_to_offsets(counts)[:-1], counts
        )
        entry_indices += np.arange(len(entry_indices))
        matrix = np.zeros((len(sets), len(counts)))
        matrix[set_ids[entry_indices], np.repeat(np.arange(len(counts)), counts)] = 1
        intersection_sizes += (matrix[left] * weights[columns]) @ matrix[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
