"""Directly addressable codes: variable-length integers with random access (Brisaboa et al., 2013).

Level 0 stores the lowest bits of every value, level 1 the next bits of the values that need more,
and so on. Each level's continuation bitmap flags those values. A value's index in the next level is
the number of set bits before it, which a rank directory provides in constant time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ticketgrid.llm.pieces import lengths_to_offsets

# Frequent tokens have small ids, and common vocabularies fit in 16 or 20 bits.
CHUNK_BITS = (8, 4, 4, 4, 4, 8)

_BLOCK_WORDS = 8


class Level(NamedTuple):
    """`size` chunks of `bits` bits each and their continuation `bitmap`, both packed LSB first.

    `ranks` stores the number of set bits before each block of 512 values, as little-endian uint32.
    The last level has no bitmap or ranks.
    """

    bits: int
    size: int
    chunks: bytes
    bitmap: bytes
    ranks: bytes


def validate_chunk_bits(chunk_bits: Sequence[int]) -> None:
    """Raise ``ValueError`` unless the chunk widths pack evenly into bytes and sum to 32 bits."""
    if sum(chunk_bits) != 32 or not set(chunk_bits) <= {1, 2, 4, 8}:
        raise ValueError(
            f"chunks must have 1, 2, 4 or 8 bits and add up to 32, not {chunk_bits}"
        )


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack(chunks: np.ndarray, bits: int) -> bytes:
    chunks_per_byte = 8 // bits
    chunks = _pad_to_multiple(chunks, chunks_per_byte)
    return sum(
        chunks[i::chunks_per_byte] << i * bits for i in range(chunks_per_byte)
    ).tobytes()


def _unpack(level: Level) -> np.ndarray:
    packed = np.frombuffer(level.chunks, np.uint8)
    chunks = np.column_stack([packed >> shift for shift in range(0, 8, level.bits)])
    return chunks.ravel()[: level.size] & (2**level.bits - 1)


def encode(values: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS) -> list[Level]:
    """Encode unsigned 32-bit values into as many levels as the largest value requires."""
    levels = []
    for bits in chunk_bits:
        chunks = _pack(values.astype(np.uint8) & (2**bits - 1), bits)
        high_bits = values >> bits
        has_more = high_bits > 0
        if not has_more.any():
            levels.append(Level(bits, len(values), chunks, b"", b""))
            break
        words = _pad_to_multiple(
            np.packbits(has_more, bitorder="little"), 8 * _BLOCK_WORDS
        ).view("<u8")
        popcounts = np.bitwise_count(words).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        ranks = lengths_to_offsets(popcounts)[:-1].astype("<u4")
        levels.append(
            Level(bits, len(values), chunks, words.tobytes(), ranks.tobytes())
        )
        values = high_bits.compress(has_more)
    return levels


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values in order, without using the rank directory."""
    values = _unpack(levels[-1]).astype("<u4")
    for level in reversed(levels[:-1]):
        has_more = np.unpackbits(
            np.frombuffer(level.bitmap, np.uint8), bitorder="little"
        )
        high_bits = values << level.bits
        values = _unpack(level).astype("<u4")
        values[np.flatnonzero(has_more.view(bool))] |= high_bits
    return values


def _rank(level: Level, indices: np.ndarray) -> np.ndarray:
    """Count the set bits before each index in the continuation bitmap."""
    blocks, bit_offsets = np.divmod(indices, 64 * _BLOCK_WORDS)
    words = np.frombuffer(level.bitmap, "<u8").reshape(-1, _BLOCK_WORDS)[blocks]
    prefix_lengths = np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
    prefix_bits = np.where(
        prefix_lengths > 0,
        words << (-prefix_lengths % 64).astype(np.uint64),
        np.uint64(0),
    )
    popcounts = np.bitwise_count(prefix_bits).sum(axis=1, dtype=np.int64)
    return np.frombuffer(level.ranks, "<u4")[blocks] + popcounts


def access(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Look up the values at the given indices, each in constant time, without decoding the rest."""
    level = levels[0]
    byte_offsets, shifts = np.divmod(indices * level.bits, 8)
    values = np.frombuffer(level.chunks, np.uint8)[byte_offsets] >> shifts & (
        2**level.bits - 1
    )
    if level.bitmap:
        has_more = (
            np.frombuffer(level.bitmap, np.uint8)[indices // 8] >> indices % 8 & 1 == 1
        )
        values[has_more] |= (
            access(levels[1:], _rank(level, indices[has_more])) << level.bits
        )
    return values
