import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from brookmill.llm.bm25 import K1, B, InvertedIndex, TermExtractor
from brookmill.llm.curriculum import Curriculum
from brookmill.llm.packing import (
    NUM_TOPICS,
    Packing,
    assemble_sequences,
    pack_documents,
    compute_retrieval_order,
)
from brookmill.llm.segments import resolve_tokenizer_path
from brookmill.session import materialize
from tests.compare import assert_rows, rows_of
from tests.helpers import get_physical_plan
from tests.llm.brute_force import assert_valid_packing
from tests.llm.test_tokens import generate_edge_case_texts

SCHEMA = "doc_id BIGINT, text STRING"


def run_packing(docs, **settings):
    return pack_documents(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        Packing(**{"end_id": 1, **settings}),
    )


def build_inverted_index(documents):
    terms = np.array([term for document in documents for term in document], np.uint32)
    return InvertedIndex(terms, np.cumsum([0, *map(len, documents)]))


def test_neighbours_are_ranked_by_bm25_score():
    rng = random.Random(1)
    documents = [
        [2**32 - 1 - int(rng.expovariate(0.05)) for _ in range(rng.randrange(25))]
        for _ in range(80)
    ]
    doc_freqs = Counter(t for doc in documents for t in set(doc))
    mean_length = np.mean([*map(len, documents)])

    def bm25_score(query, document):
        length_norm = K1 * (1 - B + B * len(document) / mean_length)
        return sum(
            math.log(1 + (80.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
            * count
            * (K1 + 1)
            / (count + length_norm)
            for term, count in Counter(document).items()
            if term in query
        )

    index = build_inverted_index(documents)
    unused_mask = np.arange(80) >= 20
    for query_idx, query in enumerate(documents[:20]):
        neighbours = list(index.neighbours(query_idx, unused_mask, 100))
        expected = sorted(
            filter(None, (bm25_score(query, document) for document in documents[20:])),
            reverse=True,
        )
        assert [
            bm25_score(query, documents[doc_idx]) for doc_idx in neighbours
        ] == pytest.approx(expected)
        assert sorted(index.neighbours(query_idx, unused_mask, 1)) == sorted(neighbours)


def test_extracts_one_term_per_word():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    first_ids = tokenizer.encode("The zürichsee, the lake").ids
    second_ids = tokenizer.encode("lake -- zürichsee!").ids
    offsets = np.cumsum([0, len(first_ids), len(second_ids)])
    terms, term_offsets = TermExtractor.of(tokenizer, 50_257).terms(
        np.array(first_ids + second_ids), offsets
    )
    assert [terms.tolist().index(term) for term in terms] == [
        0,
        1,
        0,
        3,
        3,
        1,
    ] and term_offsets.tolist() == [0, 4, 6]


def test_sequences_group_documents_by_topic(frame):
    rng = random.Random(2)
    topic_words = [
        ["".join(rng.choices("aeioubdklmnrst", k=6)) for _ in range(30)]
        for _ in range(12)
    ]
    rows = [
        (doc_id, "the " + " ".join(rng.sample(topic_words[doc_id % 12], 10)))
        for doc_id in range(600)
    ]
    sequences = assert_valid_packing(
        run_packing(frame(SCHEMA, rows), window=256).collect(), rows, 256
    )
    same_topic = [
        left.doc_id % 12 == right.doc_id % 12
        for parts in sequences.values()
        for left, right in pairwise(parts)
    ]
    assert np.mean(same_topic) > 0.9


def test_duplicate_is_not_selected_as_neighbour():
    index = build_inverted_index([[1, 2, 3], [1, 2, 3], [1, 8], [1, 9]])
    assert compute_retrieval_order(
        index, [4, 4, 4, 4], [7, 7, 5, 6], Packing(end_id=1, window=8)
    ) == [0, 2, 1, 3]


def test_heavily_duplicated_rows_do_not_skew_shards(frame, as_if_large):
    rows = [
        *enumerate(generate_edge_case_texts(500)),
        (None, "no id"),
        (-1, None),
        *[(-2, "the same row again")] * 2_000,
    ]
    sequences = assert_valid_packing(
        run_packing(frame(SCHEMA, rows), window=16, shard_tokens=1_000).collect(),
        rows,
        16,
    )
    assert (
        max(Counter(sequence_id >> 32 for sequence_id in sequences).values()) * 16
        < 1_500
    )


def test_shuffle_uses_shard_as_partition_id(frame):
    plan = get_physical_plan(run_packing(frame(SCHEMA, [(1, "a b c")]), shard_tokens=2))
    assert (
        "shufflepartitionidpassthrough" in plan and "hashpartitioning(shard" not in plan
    )


def test_packing_is_independent_of_partitioning(frame):
    rows = list(enumerate(generate_edge_case_texts(300))) * 2
    settings = {"window": 16, "shard_tokens": 1_000, "end_id": 70_000}
    pieces = run_packing(frame(SCHEMA, rows), **settings).collect()
    assert_valid_packing(pieces, rows, 16, end_id=70_000)
    assert_rows(
        run_packing(frame(SCHEMA, rows[::-1]).repartition(3), **settings), pieces
    )


def test_phases_preserve_curriculum_order(frame):
    rows = [
        (
            doc_id,
            f"word{doc_id % 7} and word{doc_id}",
            "late" if doc_id % 2 else "early",
        )
        for doc_id in range(400)
    ]
    schedules = frame(
        "source STRING, weights ARRAY<DOUBLE>",
        [("early", [1.0, 0.0]), ("late", [0.0, 1.0])],
    )
    mixed_df = materialize(
        Curriculum(
            frame(f"{SCHEMA}, source STRING", rows), schedules, max_epochs=1
        ).stream()
    )
    phase_by_id = dict(rows_of(mixed_df.selectExpr("doc_id", "floor(4 * position)")))

    pieces = run_packing(mixed_df, window=32, shard_tokens=300, phases=4).collect()
    sequences = assert_valid_packing(pieces, [row[:2] for row in rows], 32)
    assert all(
        len({phase_by_id[piece.doc_id] for piece in parts}) == 1
        for parts in sequences.values()
    )
    packed_ids = [
        piece.doc_id
        for sequence_id in sorted(sequences)
        for piece in sequences[sequence_id]
    ]
    assert packed_ids == sorted(packed_ids, key=phase_by_id.get)
    assert (
        np.mean(np.array(packed_ids[:100]) % 2) < 0.25
        and np.mean(np.array(packed_ids[-100:]) % 2) > 0.75
    )


def test_invalid_positions_are_clamped_to_first_or_last_phase(frame):
    positions = [None, math.nan, -1.0, -math.inf, 0.5, 1.0, 1e308, math.inf]
    docs = frame(
        f"{SCHEMA}, position DOUBLE, phase STRING",
        [(n, "a b", position, "x") for n, position in enumerate(positions)],
    )
    sequences = assert_valid_packing(
        run_packing(docs, phases=3).collect(),
        rows_of(docs.select("doc_id", "text")),
        2048,
    )
    doc_ids_per_sequence = [
        {piece.doc_id for piece in sequences[sequence_id]}
        for sequence_id in sorted(sequences)
    ]
    assert doc_ids_per_sequence == [{0, 1, 2, 3}, {4}, {5, 6, 7}]


@pytest.mark.parametrize("phases", [0, NUM_TOPICS + 1])
def test_rejects_out_of_range_phase_count(phases):
    with pytest.raises(ValueError, match="phases"):
        Packing(end_id=1, phases=phases)


@pytest.mark.parametrize(
    ("text", "ids"), [("a b", [64, 275, 1, 9, 9, 9]), ("a b c", [64, 275, 269, 1])]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(frame, text, ids):
    ((_, _, offsets, token_bytes),) = rows_of(
        assemble_sequences(
            run_packing(frame(SCHEMA, [(1, text)]), window=6), 6, pad_id=9
        )
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == ids and offsets == (0,)
