import json
import random
from array import array
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brookmill.llm import segments
from brookmill.llm.arrays import unpack_binary
from brookmill.llm.segments import (
    find_split_points,
    supports_segmentation,
    resolve_tokenizer_path,
)
from brookmill.llm.token_counts import count_bpe_tokens, count_tokens
from brookmill.llm.token_ids import SegmentEncoder
from tests.compare import assert_rows

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"   \n\n\t\r.,'!<>aasZ09éİΣß中🙂\u0301\u00a0\u2028\x1c\x85\x00",
    "the",
    "'ll",
    "</w>",
    "<|endoftext|>",
]


def generate_edge_case_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def write_modified_tokenizer(output_dir, modify_config):
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    modify_config(config)
    (output_dir / "altered.json").write_text(json.dumps(config))
    return config, str(output_dir / "altered.json")


def assert_token_counts_match_library(frame, texts, path):
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (text, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for text in texts
    ]
    assert_rows(
        count_tokens(
            frame("N_Tokens STRING, text STRING", [("old", text) for text in texts]),
            path,
        ),
        expected,
    )


@given(st.text("abc", max_size=30))
def test_heap_based_bpe_count_matches_naive_merging(word):
    merges = [
        ("a", "a"),
        ("b", "c"),
        ("a", "b"),
        ("aa", "a"),
        ("aa", "aa"),
        ("a", "bc"),
        ("c", "ab"),
        ("abc", "aa"),
    ]
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    assert count_bpe_tokens(word, ranks) == len(symbols)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_segmentation_preserves_pre_tokenization(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = generate_edge_case_texts(20_000)
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )

    def pre_tokenize(inputs):
        spans = (
            normalize(span) for text in inputs for span in text.split("<|endoftext|>")
        )
        return [
            word
            for span in spans
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(span)
        ]

    data, offsets = unpack_binary(pa.array(texts, pa.binary()))
    text_segments = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(find_split_points(data, offsets))
    ]
    assert supports_segmentation(json.loads(tokenizer.to_str())) and len(
        text_segments
    ) > len(texts)
    assert pre_tokenize(text_segments) == pre_tokenize(texts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_library_with_small_cache_and_slices(
    frame, monkeypatch, name
):
    monkeypatch.setattr(segments, "REMEMBERED_SEGMENTS", 50)
    monkeypatch.setattr("brookmill.llm.token_counts.SLICE_BYTES", 500)
    texts = [
        None,
        "ab" * 100_000,
        "<|startoftext|><|ENDOFTEXT|>",
        *generate_edge_case_texts(3_000),
    ]
    assert_token_counts_match_library(frame, texts, resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_segment_token_ids_match_library(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [
        f"{c}ab a{c}'s 1{c}2 .{c}. {c}{c}\n\n{c}" for c in map(chr, range(0x300))
    ] + generate_edge_case_texts(20_000)
    encoded = SegmentEncoder("H", tokenizer.to_str())(texts)
    assert [array("H", ids).tolist() for ids in encoded] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_skips_segmentation_for_unsupported_pre_tokenizer(frame, tmp_path):
    config, path = write_modified_tokenizer(
        tmp_path, lambda cfg: cfg["pre_tokenizer"].update(add_prefix_space=True)
    )
    assert not supports_segmentation(config)
    assert_token_counts_match_library(frame, generate_edge_case_texts(300), path)


def test_rejects_tokenizer_with_bpe_dropout(frame, tmp_path):
    _, path = write_modified_tokenizer(
        tmp_path, lambda cfg: cfg["model"].update(dropout=0.1)
    )
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(frame("text STRING", []), path)
