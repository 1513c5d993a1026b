"""Count byte-pair encoding (BPE) tokens using a heap and a linked list, without producing token ids.

The `tokenizers` library is used only for normalization and pre-tokenization. A word's token count is its number of
initial symbols minus the number of merges applied. The lowest-ranked adjacent pair is always merged first.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brookmill.llm.arrays import slices_by_size
from brookmill.llm.frames import TEXT_BYTES, configure_arrow_batch_size
from brookmill.llm.segments import SLICE_BYTES, SegmentLookup, is_plain

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Append an `n_tokens` column with the token count of `text`, replacing any existing column of that name.

    The tokenizer must be a BPE model in the `tokenizers` JSON format. Counts match that library's with special token
    insertion, padding and truncation disabled. A special token that appears in the text counts as one token.
    Null and empty texts have 0 tokens. Each row is counted in full and independently, with no shuffle, so duplicate
    rows get the same count. Raises `ValueError` if the tokenizer needs more than plain BPE merging.
    """
    TokenCounter(Path(tokenizer_path).read_text(encoding="utf-8"))
    configure_arrow_batch_size(docs.sparkSession)
    lookup = SegmentLookup(docs.sparkSession, tokenizer_path, TokenCounter, pa.int64())

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        results = map(lookup, slices_by_size(texts, SLICE_BYTES))
        return pa.array(
            np.concatenate(
                [
                    np.diff(np.append(0, counts).cumsum()[offsets])
                    for counts, offsets in results
                ]
            )
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on the count.
    return docs.drop("n_tokens").withColumn(
        "n_tokens", count_tokens_udf.asNondeterministic()(F.expr(TEXT_BYTES))
    )


def count_bpe_tokens(word: Sequence[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of symbols in `word` after applying all BPE merges. Ties are merged leftmost first."""
    get_rank, token_count = ranks.get, len(word)
    # The None sentinel follows the last symbol and, at index -1, precedes the first. It never merges.
    symbols: list[str | None] = [*word, None]
    next_index = list(range(1, token_count + 2))
    prev_index = list(range(-1, token_count))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        token_count -= 1
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return token_count


class TokenCounter:
    """Counts tokens per text using the tokenizer described by the JSON string `definition`."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or not all(map(is_plain, added_tokens))
        ):
            raise ValueError(
                f"Tokens can be counted for BPE with plain special tokens and no {_UNSUPPORTED_OPTIONS}."
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            token
            for token in model["vocab"]
            if len(token.removesuffix(self._word_end)) == 1
        }
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __call__(self, texts: list[str]) -> Iterator[int]:
        for text in texts:
            spans = self._special.split(text)
            count = len(spans) - 1
            for span in spans:
                for word in self._words(span):
                    symbols = [*word[:-1], word[-1] + self._word_end]
                    count += count_bpe_tokens(
                        [symbol for symbol in symbols if symbol in self._alphabet],
                        self._ranks,
                    )
            yield count

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]
