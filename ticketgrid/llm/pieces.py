"""Split a batch of texts into words or pieces, so expensive work runs once per distinct value."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from itertools import batched, islice

import numpy as np
import pyarrow as pa


class ByteSet:
    """A set of byte values, backed by a 256-entry lookup table."""

    def __init__(self, members: Iterable[int]):
        members = set(members)
        self._table = bytes(value in members for value in range(256))

    def marks(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that are in the set."""
        return np.frombuffer(data.tobytes().translate(self._table), dtype=bool)


NON_WHITESPACE_BYTES = ByteSet(set(range(256)) - set(b" \t\n\v\f\r"))
# ASCII letters and digits, plus every byte of a non-ASCII character.
WORD_BYTES = ByteSet(
    value for value in range(256) if value > 127 or chr(value).isalnum()
)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, and the word offsets."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(np.fromiter(map(len, words), np.int64))


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert `to_raw_bytes`, building a ``string`` or ``binary`` array without copying `data`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pieces of a batch of texts.

    Text ``i`` consists of the `distinct` pieces at indices ``codes[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each piece belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-piece `values` for each text."""
        return np.bincount(self.owners, values, minlength=len(self.counts))

    def concatenate(self, replacements: list[bytes]) -> pa.Array:
        """Map each distinct piece to its replacement and concatenate the bytes for each text."""
        data, piece_offsets = to_raw_bytes(
            pa.array(replacements, pa.large_binary()).take(self.codes)
        )
        return from_raw_bytes(data, piece_offsets[self.bounds], pa.binary())


def _dictionary_encode(
    data: np.ndarray, piece_offsets: np.ndarray, text_offsets: np.ndarray
) -> Pieces:
    pieces = from_raw_bytes(data, piece_offsets, pa.string()).dictionary_encode()
    return Pieces(pieces.dictionary, pieces.indices.to_numpy(), text_offsets)


def split_pieces(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> Pieces:
    """Split the texts before each byte flagged by `find_boundaries`, preserving all bytes.

    `find_boundaries` may look one byte ahead, which crosses into the next text at a text's last
    byte. A text is therefore never split at that position.
    """
    data, offsets = to_raw_bytes(texts)
    is_boundary = np.append(find_boundaries(data), True)
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        data, piece_offsets, np.searchsorted(piece_offsets, offsets)
    )


def split_words(texts: pa.Array, word_bytes: ByteSet) -> Pieces:
    """Split the texts into words, defined as maximal runs of `word_bytes`."""
    data, offsets = to_raw_bytes(texts)
    in_word = word_bytes.marks(data)
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return _dictionary_encode(
        data[in_word],
        lengths_to_offsets(ends - starts),
        np.searchsorted(starts, offsets),
    )


class PieceCache[T]:
    """A memory-bounded, worker-local cache of per-piece results.

    When full, it evicts the newest half of its entries, since frequent pieces tend to appear early.
    """

    _ENTRY_BYTES = 130
    _PIECES_PER_CALL = 8192

    def __init__(
        self, compute: Callable[[list[str]], Iterable[T]], max_bytes: int = 96 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[str, T] = {}
        self._bytes = 0

    def _size_of(self, pieces: Collection[str]) -> int:
        return self._ENTRY_BYTES * len(pieces) + 3 * sum(map(len, pieces))

    def __call__(self, distinct_pieces: pa.Array) -> list[T]:
        """Return the result for each piece, computing cache misses in batches."""
        while self._bytes > self._max_bytes:
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._bytes = self._size_of(self._known)
        pieces = as_list(distinct_pieces)
        results = list(map(self._known.get, pieces))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for batch_indices in batched(miss_indices, self._PIECES_PER_CALL):
            batch = [pieces[i] for i in batch_indices]
            self._bytes += self._size_of(batch)
            for i, result in zip(batch_indices, self._compute(batch), strict=True):
                results[i] = self._known[pieces[i]] = result
        return results
