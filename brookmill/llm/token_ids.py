"""Encode text segments to token ids that exactly match the output of the `tokenizers` library.

For a plain byte-level tokenizer, `tiktoken` produces the same ids at a quarter of the cost. This fast path only handles
short Latin-script segments without special tokens, since the libraries may classify newer characters differently.
"""

from __future__ import annotations

import json
import re
from array import array
from typing import Any

import tiktoken
from tokenizers import Tokenizer

# The standard pre-tokenization regex for byte-level tokenizers.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map printable bytes to themselves, and all other bytes to characters starting at U+0100.
_BYTE_OF_SYMBOL = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=0x100))
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
_SHORT_LATIN_PATTERN = re.compile(r"[^<\u0250-\U0010ffff]{,100}")


class SegmentEncoder:
    """Encodes each segment as token ids, packed into bytes using the C type given by `type_code`."""

    def __init__(self, type_code: str, definition: str):
        self._type_code = type_code
        self._shortcut = _to_tiktoken_encoding(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def __call__(self, segments: list[str]) -> list[bytes]:
        return [
            array(self._type_code, self._ids(segment)).tobytes() for segment in segments
        ]

    def _ids(self, segment: str) -> list[int]:
        if self._shortcut and _SHORT_LATIN_PATTERN.fullmatch(segment):
            return self._shortcut.encode_ordinary(segment)
        return self._tokenizer.encode(segment, add_special_tokens=False).ids


def _to_tiktoken_encoding(definition: dict[str, Any]) -> tiktoken.Encoding | None:
    """Convert a tokenizer definition to a `tiktoken` encoding, or return None if it is incompatible.

    Requires plain byte-level BPE with the standard split pattern and merges ordered by token id.
    """
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_compatible = (
        (model["type"], definition["normalizer"]) == ("BPE", None)
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and not any(map(model.get, _MODEL_OPTIONS))
        and all("<" in token["content"] for token in definition["added_tokens"])
    )
    if not is_compatible:
        return None
    vocab = model["vocab"]
    base_tokens = [token for token in vocab if len(token) == 1]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if len(base_tokens) != 256 or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    ranks = {
        token.translate(_BYTE_OF_SYMBOL).encode("latin-1"): vocab[token]
        for token in base_tokens + merged_tokens
    }
    return tiktoken.Encoding(
        "byte-level", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
