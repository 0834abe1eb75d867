"""Count SentencePiece BPE tokens without materializing them.

A text starts as one symbol per character, or one per byte for out-of-vocabulary characters.
Each merge removes one symbol, so the token count is the initial symbol count minus the merge count.
"""

import sys
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from ticketgrid.llm.kernels import apply_kernel, sanitize_text
from ticketgrid.llm.merging import EMPTY, BpeMerger, MergeRule
from ticketgrid.llm.pieces import PieceCache, as_list, to_code_points, split_pieces

# SentencePiece's space marker. Replaced with a one-byte space so byte pairs reveal word boundaries.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Sample text that exposes unsupported model types through a token count mismatch.
_PROBE_TEXT = "Unbelievably  tokenised antidisestablishmentarianism:\n\t3.14159 ñandú 語彙 \U00010437"


class _BpeTokenCounter:
    """A token counter built from a model's merge ranks and its unmergeable byte pairs."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARKER, " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        symbols = {piece: symbol_id for symbol_id, piece in enumerate(scores)}
        self._merger = BpeMerger(
            MergeRule(
                symbols[piece[:split]],
                symbols[piece[split:]],
                symbols[piece],
                rank_by_score[score],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        characters = [piece for piece in symbols if len(piece) == 1]
        self._symbol_of = np.full(sys.maxunicode + 1, EMPTY, dtype=np.int32)
        self._symbol_of[list(map(ord, characters))] = list(map(symbols.get, characters))
        self._memo = PieceCache(self._count_words)
        self._apart = np.ones((256, 256), dtype=bool)
        self._apart[
            *zip(*{pair for piece in symbols for pair in pairwise(piece.encode())})
        ] = False
        # Never split before a UTF-8 continuation byte.
        self._apart[:, 0x80:0xC0] = False

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), dtype=bool)
        is_boundary[1:] = self._apart.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def _count_words(self, words: list[str]) -> list[int]:
        code_points, offsets = to_code_points(words)
        symbols = self._symbol_of[code_points]
        n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
        initial_counts = np.add.reduceat(
            np.where(symbols == EMPTY, n_bytes, 1), offsets[:-1]
        )
        return (initial_counts - self._merger.merge(symbols, offsets)).tolist()

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, running BPE merges once per distinct word."""
        normalized = pa.array(
            map(self._processor.normalize, as_list(texts)), pa.large_string()
        )
        words = split_pieces(
            pc.replace_substring(normalized, _SPACE_MARKER, " "), self._find_cuts
        )
        counts = np.array(self._memo(words.distinct), dtype=np.int64)
        return pa.array(words.total(counts[words.codes]).astype(np.int64))

    def fits_model(self) -> bool:
        """Return whether this counter matches SentencePiece's token count on the probe text."""
        return self.count(pa.array([_PROBE_TEXT]))[0].as_py() == len(
            self._processor.encode(_PROBE_TEXT)
        )


@lru_cache(maxsize=1)
def _get_token_counter(model: bytes) -> _BpeTokenCounter:
    return _BpeTokenCounter(model)


def count_tokens(text: Column | str, model: bytes) -> Column:
    """Count the tokens in the full text, given the contents of a SentencePiece ``.model`` file.

    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text.
    Null and empty texts have 0 tokens.
    """
    if not _get_token_counter(model).fits_model():
        raise ValueError(
            "the model must be a SentencePiece BPE model with byte fallback"
        )
    return apply_kernel(
        sanitize_text(text), lambda: _get_token_counter(model).count, "bigint"
    )
