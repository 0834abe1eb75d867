"""Load tokenizer files and find split points that preserve a text's tokenization."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np

from ticketgrid.llm.pieces import ByteSet

# Pre-tokenizer pattern that keeps words, single digits and punctuation, and drops whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_WHITESPACE_CHARS = " \n"


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file. Its bytes are serialized with tasks, so executors don't need the file.

    `name` is an absolute path, or a file in `folder`, which defaults to ``$TOKENIZER_DIR``.
    """
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def get_stage_steps(stage: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer as a list, which may be empty."""
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer is known to encode each word independently of its context."""
    pre_tokenizers = get_stage_steps(config["pre_tokenizer"])
    step_types = [step["type"] for step in pre_tokenizers]
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if step_types == ["Split", "ByteLevel"]:
        split_rule = (
            pre_tokenizers[0]["pattern"].get("Regex"),
            pre_tokenizers[0]["behavior"],
            pre_tokenizers[0]["invert"],
        )
        is_supported = split_rule == (_WORD_SPLIT_PATTERN, "Removed", True)
        safe_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    else:
        is_supported = step_types == ["ByteLevel"] and pre_tokenizers[0]["use_regex"]
    added_tokens_are_safe = not any(
        set(token["content"]) & set(_WHITESPACE_CHARS)
        or any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in config["added_tokens"]
    )
    return (
        is_supported
        and added_tokens_are_safe
        and not pre_tokenizers[-1]["add_prefix_space"]
        and all(
            step in safe_normalizers for step in get_stage_steps(config["normalizer"])
        )
    )


def make_word_splitter(tokenizer_json: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Build a splitter for `pieces.split_pieces` whose pieces encode to the full text's tokens.

    Splits before the last space or newline preceding a word, and between a letter and punctuation.
    For an unrecognized tokenizer the text is not split, which is slower but gives the same tokens.
    """
    config = json.loads(tokenizer_json)
    if not _encodes_words_independently(config):
        return lambda data: np.zeros(len(data), dtype=bool)
    added_tokens = [token["content"].encode() for token in config["added_tokens"]]
    whitespace = ByteSet(_WHITESPACE_CHARS.encode())
    letters = ByteSet(string.ascii_letters.encode())
    punctuation = ByteSet(set(string.punctuation.encode()).difference(*added_tokens))
    # Don't split whitespace before an added token: it is tokenized as one run, as at the end of a text.
    word_starts = ByteSet(
        set(range(0x21, 256))
        - {*_UNICODE_SPACE_LEAD_BYTES, *[token[0] for token in added_tokens]}
    )

    def find_split_points(data: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data), dtype=bool)
        split_mask[:-1] = whitespace.marks(data[:-1]) & word_starts.marks(data[1:])
        split_mask[1:] |= letters.marks(data[:-1]) & punctuation.marks(data[1:])
        return split_mask

    return find_split_points
