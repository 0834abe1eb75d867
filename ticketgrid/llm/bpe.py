"""Byte-pair encoding (BPE) and decoding that splits words at guaranteed token boundaries.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so there is always a
token boundary between them. Each word is split at these boundaries, the fragments are merged
independently, and their ids are concatenated. Words repeat often, so most are served from a cache.

The vocabulary is a byte-level BPE file from the ``tokenizers`` library, and the results match its
``encode(text, add_special_tokens=False)`` and ``decode(ids, skip_special_tokens=False)``. Encoding
uses that library only for Unicode normalization and pre-tokenization. The file's truncation and
padding settings are ignored. A null text or id list is treated as empty.
"""

import json
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketgrid.llm.kernels import apply_kernel, sanitize_text
from ticketgrid.llm.merging import EMPTY, BpeMerger, MergeRule
from ticketgrid.llm.pieces import (
    PieceCache,
    as_list,
    lengths_to_offsets,
    to_code_points,
    split_pieces,
    from_raw_bytes,
    to_raw_bytes,
)
from ticketgrid.llm.vocabularies import get_stage_steps, make_word_splitter

# Byte-level vocabularies map each byte to a code point below this value. Added tokens start here.
_ALPHABET_END = 512


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizers = get_stage_steps(spec["pre_tokenizer"])
    if (
        model["type"] != "BPE"
        or not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
    ):
        raise ValueError("the tokenizer must be a byte-level BPE")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported = [option for option in options if model.get(option)]
    for option in ("lstrip", "rstrip", "single_word", "normalized"):
        unsupported += [option] * any(token[option] for token in spec["added_tokens"])
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what isn't supported: {', '.join(unsupported)}"
        )


class _Vocabulary:
    """Lookup tables for a tokenizer file. Ids are packed as little-endian 32-bit integers."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merger = BpeMerger(
            MergeRule(vocab[left], vocab[right], vocab[left + right], rank)
            for rank, (left, right) in enumerate(pairs)
        )
        alphabet = list(map(chr, range(_ALPHABET_END)))
        self._inner_ids, self._last_ids = (
            np.array(
                [vocab.get(ch + suffix, EMPTY) for ch in alphabet]
                + [*added_tokens.values()]
            )
            for suffix in ("", word_suffix)
        )
        self._joinable = np.zeros([len(self._inner_ids)] * 2, dtype=bool)
        self._joinable[
            *zip(*{pair for token in vocab for pair in pairwise(map(ord, token))})
        ] = True
        self._stand_ins = {
            token: chr(i) for i, token in enumerate(added_tokens, _ALPHABET_END)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = tokenizer.decoder
        self._find_cuts = make_word_splitter(tokenizer_json)
        self._memo = PieceCache(self._encode_pieces)

    def _words(self, piece: str) -> list[str]:
        """Pre-tokenize a piece into byte-level words. Added tokens become one-character words."""
        words = []
        for i, part in enumerate(self._added.split(piece)):
            if i % 2:
                words.append(self._stand_ins[part])
            else:
                words += [word for word, _ in self._split(self._normalise(part))]
        return words

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        words = list(map(self._words, pieces))
        code_points, word_offsets = to_code_points(list(chain.from_iterable(words)))
        symbols = self._inner_ids[code_points]
        last_indices = word_offsets[1:] - 1
        symbols[last_indices] = self._last_ids[code_points[last_indices]]
        is_boundary = np.zeros(len(code_points) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._joinable[code_points[:-1], code_points[1:]]
        is_boundary[word_offsets] = True
        self._merger.merge(symbols, np.flatnonzero(is_boundary))
        is_token = symbols != EMPTY
        offsets = lengths_to_offsets(is_token)[
            word_offsets[lengths_to_offsets(list(map(len, words)))]
        ]
        return as_list(
            from_raw_bytes(symbols[is_token].astype("<u4"), 4 * offsets, pa.binary())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        pieces = split_pieces(texts, self._find_cuts)
        return pieces.concatenate(self._memo(pieces.distinct))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        joined = as_list(pc.binary_join(token_lists, ""))
        return pa.array([self._decoder.decode([text]) for text in joined], pa.string())


@lru_cache(maxsize=1)
def _load_vocabulary(tokenizer_json: bytes) -> _Vocabulary:
    return _Vocabulary(tokenizer_json)


def _unpack_ids(packed: pa.Array) -> pa.Array:
    data, offsets = to_raw_bytes(packed)
    return pa.ListArray.from_arrays(
        pa.array(offsets // 4, pa.int32()), data.view("<i4")
    )


class BytePairCodec:
    """Column functions that encode and decode text with a given tokenizer file."""

    def __init__(self, tokenizer_json: bytes):
        _validate_tokenizer_spec(json.loads(tokenizer_json))
        self._json = tokenizer_json

    def _apply(
        self,
        column: Column,
        kernel: Callable[[_Vocabulary, pa.Array], pa.Array],
        return_type: str,
    ) -> Column:
        return apply_kernel(
            column, lambda: partial(kernel, _load_vocabulary(self._json)), return_type
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids."""

        def kernel(vocabulary: _Vocabulary, texts: pa.Array) -> pa.Array:
            return _unpack_ids(vocabulary.encode(texts))

        return self._apply(sanitize_text(text), kernel, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, skipping null and out-of-vocabulary ids."""
        return self._apply(F.coalesce(ids, F.array()), _Vocabulary.decode, "string")

    def round_trip(self, text: Column | str, *, packed: bool = False) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded``.

        If `packed` is true, the ids are returned as binary (little-endian uint32).
        """

        def kernel(vocabulary: _Vocabulary, texts: pa.Array) -> pa.Array:
            packed_ids = vocabulary.encode(texts)
            id_lists = _unpack_ids(packed_ids)
            fields = [packed_ids if packed else id_lists, vocabulary.decode(id_lists)]
            return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

        return_type = f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: string>"
        return self._apply(sanitize_text(text), kernel, return_type)
