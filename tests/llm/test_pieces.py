"""Tests batch slicing and text splitting against plain string operations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketgrid.llm.kernels import iter_bounded_slices
from ticketgrid.llm.pieces import (
    NON_WHITESPACE_BYTES,
    PieceCache,
    as_list,
    split_pieces,
    split_words,
)

TEXTS = st.lists(st.text("ab é語\n", max_size=12), min_size=1, max_size=8)


@settings(max_examples=200)
@given(TEXTS)
def test_split_words_respects_row_boundaries_in_sliced_batch(texts):
    words = split_words(
        pa.array(["before", *texts, "after"])[1:-1], NON_WHITESPACE_BYTES
    )
    all_words = as_list(words.distinct.take(words.codes))
    words_per_text = [
        all_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_per_text == [re.findall(r"\S+", text) for text in texts]


@settings(max_examples=200)
@given(TEXTS)
def test_split_and_concatenate_round_trip(texts):
    pieces = split_pieces(pa.array(texts), lambda data: data == ord(" "))
    joined = pieces.concatenate([piece.encode() for piece in as_list(pieces.distinct)])
    assert as_list(joined) == [text.encode() for text in texts]


def test_slices_cover_all_rows_and_only_single_row_slices_exceed_limit():
    texts = pa.array(["aaaa", None, "bb", "c" * 50, "", "dddd", "e"])
    assert list(iter_bounded_slices(texts, 6)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
    ]


def test_full_cache_recomputes_uncached_pieces():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces) or map(len, pieces), max_bytes=400
    )
    assert cache(pa.array(["a", "bb"])) == [1, 2]
    assert cache(pa.array(["bb", "ccc"])) == [2, 3]
    assert cache(pa.array(["a", "ccc"])) == [1, 3]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]
