"""Cached tokenization that processes each distinct word once rather than on every occurrence.

Texts are split into segments at boundaries that no token can span. Most segments are single words and most words
recur, so each worker caches its results per segment. The output is identical to tokenizing the unsplit text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from itertools import batched
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from brookmill.llm.arrays import pack_binary, release_memory, unpack_binary

# Target bytes of text per lookup call, and the capacity of each worker's segment cache.
SLICE_BYTES = 1024 * 1024
REMEMBERED_SEGMENTS = 340_000

# The published split pattern used by lowercasing tokenizers that drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers and pre-tokenizers known to be compatible with `find_split_points`.
_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SAFE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

# A factory that takes a tokenizer's JSON definition and returns a function computing one value per segment.
Evaluator = Callable[[str], Callable[[list[str]], Iterable[Any]]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the concatenated texts in `data`, including all `text_offsets`."""
    is_letter = (data | 32) - 97 < 26
    is_visible = data - 33 < 94
    is_space = data == 32
    is_newline = data == 10
    # Ignore a letter at the start of a text so that it cannot trigger a split at the end of the previous text.
    is_inner_letter = np.append(is_letter, False)
    is_inner_letter[text_offsets] = False
    split_mask = np.append(is_space & is_inner_letter[1:], False)
    split_mask[1:-1] |= is_visible[:-1] & is_space[1:]
    split_mask[1:-1] |= is_letter[:-1] & (is_newline | (data == 44) | (data == 46))[1:]
    split_mask[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)


def supports_segmentation(definition: dict[str, Any]) -> bool:
    """Return whether this tokenizer's tokens are guaranteed not to span a boundary from `find_split_points`."""

    def get_steps(component: str, steps_key: str) -> list[dict[str, Any]]:
        return (
            definition[component].get(steps_key, [definition[component]])
            if definition[component]
            else []
        )

    def matches_any(step: dict[str, Any], specs: Iterable[dict[str, Any]]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            matches_any(step, _SAFE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(matches_any(step, _SAFE_PRE_TOKENIZERS) for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            is_plain(token) and not set(token["content"]) & set(" \n,.")
            for token in definition["added_tokens"]
        )
    )


def is_plain(added_token: dict[str, Any]) -> bool:
    """Return whether a special token is matched literally, regardless of the surrounding text."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


class SegmentLookup:
    """Cached lookup that maps text segments to values of type `kind`. Created on the driver and called in tasks.

    The tokenizer file is read once and broadcast, so executors do not need a local copy. Texts are left unsplit if
    `supports_segmentation` is false for the tokenizer.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        evaluator: Evaluator,
        kind: pa.DataType,
    ):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._cut = supports_segmentation(json.loads(definition))
        self._evaluator, self._kind = evaluator, kind
        # Workers reuse their copy of a broadcast value, so state stored in it persists across tasks.
        self._worker_state = spark.sparkContext.broadcast({"definition": definition})

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values for all segments of binary `texts` in order, and the offsets that delimit each text."""
        data, text_offsets = unpack_binary(texts)
        split_points = (
            find_split_points(data, text_offsets)
            if self._cut
            else np.unique(text_offsets)
        )
        segments = pack_binary(data, split_points).dictionary_encode()
        values = pa.array(
            self._values(segments.dictionary.to_numpy(zero_copy_only=False).tolist()),
            self._kind,
        )
        return values.take(segments.indices), np.searchsorted(
            split_points, text_offsets
        )

    def _values(self, segments: list[bytes]) -> list[Any]:
        state = self._worker_state.value
        if "evaluate" not in state:
            state.update(evaluate=self._evaluator(state["definition"]), known={})
            release_memory()
        evaluate = state["evaluate"]
        cache = state["known"]
        values = list(map(cache.get, segments))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(
            min(len(cache), len(cache) + len(miss_indices) - REMEMBERED_SEGMENTS)
        ):
            cache.popitem()
        for batch_indices in batched(miss_indices, 1024):
            batch_values = evaluate(
                [segments[i].decode(errors="replace") for i in batch_indices]
            )
            for i, value in zip(batch_indices, batch_values, strict=True):
                values[i] = value
                if len(segments[i]) <= 32:
                    cache[segments[i]] = value
        return values
