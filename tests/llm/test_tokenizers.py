"""Tests encoding, decoding and token counting against the reference tokenizer libraries."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_long_text, table, values
from ticketgrid.llm.bpe import BytePairCodec
from ticketgrid.llm.inputs import BYTE_TOKENIZER, PIECE_TOKENIZER, WORD_TOKENIZER
from ticketgrid.llm.merging import EMPTY, BpeMerger, MergeRule
from ticketgrid.llm.pieces import split_pieces
from ticketgrid.llm.token_counts import count_tokens
from ticketgrid.llm.vocabularies import read_tokenizer_file, make_word_splitter


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return edge cases, a long text, and random mixes of tokenizer special cases and Unicode."""
    rng = random.Random(1)
    fragments = [*" \n\t.,!'sÉé語1<  ́Σ▁", "  ", "the", "'ll", "ing", "<|endoftext|>"]
    fragment_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    code_points = [point for point in range(0x1F000) if not 0xD800 <= point < 0xE000]
    unicode_texts = [
        "".join(map(chr, rng.choices(code_points, k=30))) for _ in range(300)
    ]
    return [*EDGE_CASE_TEXTS, generate_long_text(), *fragment_texts, *unicode_texts]


@pytest.mark.parametrize("repeats", [1, 3, 12, 13, 100])
def test_merges_lowest_rank_then_leftmost_for_any_word_length(repeats):
    a, b, c, aa, ab, bc, abc = range(7)
    merger = BpeMerger(
        [
            MergeRule(b, c, bc, 0),
            MergeRule(a, a, aa, 1),
            MergeRule(a, b, ab, 2),
            MergeRule(a, bc, abc, 3),
        ]
    )
    symbols = np.array([a, a, a, b, c] * repeats + [a, a])
    merge_counts = merger.merge(
        symbols, np.array([0, len(symbols) - 2, len(symbols) - 1, len(symbols)])
    )
    assert merge_counts.tolist() == [3 * repeats, 0, 0]
    assert symbols.tolist() == [aa, EMPTY, abc, EMPTY, EMPTY] * repeats + [a, a]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, texts, name):
    tokenizer_bytes = read_tokenizer_file(name)
    reference = Tokenizer.from_buffer(tokenizer_bytes)
    for text, result in zip(
        texts, values(spark, texts, BytePairCodec(tokenizer_bytes).round_trip("text"))
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert result["token_ids"] == ids
        assert result["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(spark):
    codec = BytePairCodec(read_tokenizer_file(BYTE_TOKENIZER))
    round_trip_col = codec.decode(codec.encode("text"))
    assert values(spark, EDGE_CASE_TEXTS, round_trip_col) == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert values(spark, [], round_trip_col) == []


def test_decode_skips_null_and_out_of_range_ids(spark):
    ids_df = table(
        spark, [(0, None), (1, [64, None, -1, 10**6, 65])], "n int, ids array<int>"
    )
    decoded_col = BytePairCodec(read_tokenizer_file(BYTE_TOKENIZER)).decode("ids")
    assert sorted(map(tuple, ids_df.select("n", decoded_col).collect())) == [
        (0, ""),
        (1, "ab"),
    ]


def test_unsupported_tokenizer_options_disable_splitting_or_raise():
    spec = json.loads(read_tokenizer_file(BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    assert (
        len(
            split_pieces(
                pa.array(["one two, three"]),
                make_word_splitter(json.dumps(spec).encode()),
            ).codes
        )
        == 1
    )
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(json.dumps(spec).encode())


def test_token_counts_match_sentencepiece(spark, texts):
    model = read_tokenizer_file(PIECE_TOKENIZER)
    reference = SentencePieceProcessor(model_proto=model)
    expected = [len(reference.encode(text or "")) for text in texts]
    assert values(spark, texts, count_tokens("text", model)) == expected
    assert values(spark, [], count_tokens("text", model)) == []
