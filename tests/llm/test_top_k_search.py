import numpy as np
import pytest

from brookmill.llm.top_k_search import (
    ColumnarVectors,
    find_pairs_above_threshold,
    search_top_k,
)
from tests.compare import assert_rows

INTEGER_VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    for query_id, query in queries:
        eligible = (
            row for row in candidates if not (exclude_self and row[0] == query_id)
        )
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), candidate_id)
            for candidate_id, vector in eligible
        )
        yield from (
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("tile_values", "block_dimensions"), [(2_000_000, 4), (1_000, 5), (2_000_000, 99)]
)
def test_tiled_search_matches_brute_force_with_ties_and_duplicates(
    frame, tile_values, block_dimensions
):
    vectors = np.random.default_rng(1).integers(-3, 4, (900, 12))
    vectors[::3] = vectors[0]
    rows = list(zip(range(-450, 450), vectors.tolist()))
    options = {"tile_values": tile_values, "block_dimensions": block_dimensions}
    assert_rows(
        search_top_k(
            frame(INTEGER_VECTOR_SCHEMA, rows[::7]),
            frame(INTEGER_VECTOR_SCHEMA, rows),
            5,
            **options,
        ),
        brute_force_top_k(rows[::7], rows, 5),
    )


def test_float_search_with_self_matches_allowed(frame):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(300, 40)).tolist()))
    vectors = frame("vec_id INT, embedding ARRAY<DOUBLE>", rows)
    result_df = search_top_k(
        vectors.filter("vec_id < 9"), vectors, 3, exclude_self=False
    )
    assert_rows(result_df, brute_force_top_k(rows[:9], rows, 3, exclude_self=False))


def test_integer_scores_are_exact_beyond_double_precision(frame):
    rows = [(1, [2**31 + 1, 1]), (2, [2**31 + 1, 2]), (3, [2**31 + 1, 3])]
    assert_rows(
        search_top_k(
            frame(INTEGER_VECTOR_SCHEMA, rows), frame(INTEGER_VECTOR_SCHEMA, rows), 1
        ),
        brute_force_top_k(rows, rows, 1),
    )


def test_deduplicates_ids_and_ignores_null_ids(frame):
    vectors = frame(
        INTEGER_VECTOR_SCHEMA, [(1, [1]), (1, [1]), (2, [2, 9]), (None, [5]), (3, [])]
    )
    assert_rows(
        search_top_k(vectors.filter("vec_id = 1"), vectors, 9),
        [(1, 1, 2, 2), (1, 2, 3, 0)],
    )


def test_pruned_candidates_are_skipped_in_later_blocks():
    columns = np.zeros((4, 100))
    columns[:, 7] = 5
    query = ColumnarVectors.of(np.arange(1), np.ones((4, 1)), 2)
    candidates = ColumnarVectors.of(np.arange(100), columns, 2)
    candidates.blocks[1, :, 8:] = 1_000
    assert [
        values.tolist()
        for values in find_pairs_above_threshold(query, candidates, np.array([3.0]))
    ] == [[0], [7], [20.0]]
