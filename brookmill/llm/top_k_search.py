"""Exact top-k inner product search, using branch-and-bound over vectors in columnar layout.

Queries and candidates are hash-partitioned into groups, and each task searches one tile of the resulting grid. Scores
are accumulated one block of dimensions at a time, and a pair is pruned once its upper bound cannot reach the top k
(de Vries et al., "Efficient k-NN search on vertically decomposed data", 2002). Each tile returns only its local top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from brookmill.llm.arrays import concat_ranges, find_run_boundaries
from brookmill.llm.frames import deduplicate_by_id
from brookmill.session import materialize_with_count

IS_FINITE = "forall(embedding, x -> nvl(abs(CAST(x AS DOUBLE)) < double('inf'), false))"

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 2048
# When the fraction of unpruned pairs falls below this, gathering them is cheaper than multiplying the whole block.
_COMPACTION_THRESHOLD = 1 / 32
# Bounds are widened by this fraction of the vector norm, so rounding error never prunes a true neighbor.
_ROUNDING_MARGIN = 1e-6


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    block_dimensions: int = 16,
    tile_values: int = 2_000_000,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must have `vec_id` and `embedding`; other columns are ignored. Integer vectors produce exact BIGINT
    scores, clamped to that type's range; other vectors produce DOUBLE scores. Use unit vectors for cosine similarity.
    `tile_values` limits the number of vector components a task holds per input; it does not affect the result.

    Ties are broken by ascending id, and a query with fewer than `k` candidates returns all of them. Vectors that are
    null or contain a null or non-finite component are excluded. Shorter vectors, including empty ones, are zero-padded.
    Ids are handled by `deduplicate_by_id`. If either input is empty, the result is empty.
    """
    if min(k, block_dimensions, tile_values) < 1:
        raise ValueError("k, block_dimensions and tile_values must be at least 1.")
    (queries, query_count), (candidates, candidate_count) = _prepare_vectors(
        queries
    ), _prepare_vectors(candidates)
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    dimensions = max(
        df.selectExpr("max(size(embedding))").first()[0] or 1 for df in inputs
    )

    tile_rows = max(tile_values // dimensions, 1)
    candidate_groups = max(math.ceil(candidate_count / tile_rows), 1)
    # Split the queries further to use idle cores. Splitting the candidates would weaken every task's pruning bounds.
    min_query_groups = math.ceil(
        2 * queries.sparkSession.sparkContext.defaultParallelism / candidate_groups
    )
    query_groups = max(math.ceil(query_count / tile_rows), min_query_groups)

    def replicate_to_tiles(
        df: DataFrame,
        group_col: str,
        num_groups: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {num_groups}) AS {group_col}",
            f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}",
        )
        # Tiles are small but compute-heavy, so set an explicit partition count to stop Spark from coalescing them.
        return replicated.repartition(
            min(num_groups * num_replicas, 100_000), "query_group", "candidate_group"
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table,
            candidate_table,
            k,
            exclude_self,
            dimensions,
            block_dimensions,
            is_integral,
        )

    tiled_queries = replicate_to_tiles(
        queries, "query_group", query_groups, "candidate_group", candidate_groups
    )
    tiled_candidates = replicate_to_tiles(
        candidates, "candidate_group", candidate_groups, "query_group", query_groups
    )
    rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return (
        tiled_queries.groupBy("query_group", "candidate_group")
        .cogroup(tiled_candidates.groupBy("query_group", "candidate_group"))
        .applyInArrow(
            search_tile,
            f"query_id BIGINT, vec_id BIGINT, score {'BIGINT' if is_integral else 'DOUBLE'}",
        )
        .selectExpr("query_id", f"{rank_sql} AS rank", "vec_id", "score")
        .filter(f"rank <= {k}")
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    finite_vectors = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "embedding"
    ).filter(IS_FINITE)
    return materialize_with_count(deduplicate_by_id(finite_vectors, "vec_id"))


@dataclass(frozen=True)
class ColumnarVectors:
    """Vectors sorted by ascending id and stored as `blocks[block, dimension, vector]`.

    `after[block, vector]` is the L2 norm of the dimensions after that block, plus a rounding margin.
    """

    ids: np.ndarray
    blocks: np.ndarray
    after: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, columns: np.ndarray, block_dimensions: int
    ) -> ColumnarVectors:
        padded = np.pad(columns, ((0, -len(columns) % block_dimensions), (0, 0)))
        blocks = padded.reshape(-1, block_dimensions, len(ids))
        suffix_norms = np.sqrt(
            np.einsum("bdv,bdv->bv", blocks, blocks)[::-1].cumsum(axis=0)[::-1]
        )
        return cls(
            ids,
            blocks,
            np.pad(suffix_norms[1:], ((0, 1), (0, 0)))
            + _ROUNDING_MARGIN * suffix_norms[0],
        )

    def __getitem__(self, key: slice) -> ColumnarVectors:
        return ColumnarVectors(
            self.ids[key], self.blocks[:, :, key], self.after[:, key]
        )


def find_pairs_above_threshold(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of all pairs that score above their query's threshold."""
    partial_scores = 0
    blocks = iter(range(len(queries.blocks)))
    for block in blocks:
        partial_scores += queries.blocks[block].T @ candidates.blocks[block]
        unpruned = (
            partial_scores + np.outer(queries.after[block], candidates.after[block])
            > thresholds[:, None]
        )
        if np.count_nonzero(unpruned) < _COMPACTION_THRESHOLD * unpruned.size:
            break
    (query_idx, candidate_idx), scores = np.nonzero(unpruned), partial_scores[unpruned]
    for block in blocks:
        scores += np.einsum(
            "dp,dp->p",
            queries.blocks[block][:, query_idx],
            candidates.blocks[block][:, candidate_idx],
        )
        unpruned = (
            scores
            + queries.after[block, query_idx] * candidates.after[block, candidate_idx]
            > thresholds[query_idx]
        )
        query_idx = query_idx[unpruned]
        candidate_idx = candidate_idx[unpruned]
        scores = scores[unpruned]
    above_threshold = scores > thresholds[query_idx]
    return (
        query_idx[above_threshold],
        candidate_idx[above_threshold],
        scores[above_threshold],
    )


def _top_k_per_query(
    queries: ColumnarVectors, candidates: ColumnarVectors, k: int, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top `k` candidates. Unfilled entries have a score of -inf."""
    query_count = len(queries.ids)
    best_ids = np.zeros((query_count, k), np.int64)
    best_scores = np.full((query_count, k), -np.inf, queries.blocks.dtype)
    start = 0
    while start < len(candidates.ids):
        # Start with small batches, since there is no pruning threshold yet. Ids ascend, so later ties can be skipped.
        batch_size = min(max(start, k), _CANDIDATE_BATCH_SIZE)
        query_idx, candidate_idx, scores = find_pairs_above_threshold(
            queries, candidates[start : start + batch_size], best_scores[:, -1]
        )
        ids = candidates.ids[start + candidate_idx]
        if exclude_self:
            scores[ids == queries.ids[query_idx]] = -np.inf
        query_idx = np.append(np.repeat(np.arange(query_count), k), query_idx)
        ids = np.append(best_ids, ids)
        scores = np.append(best_scores, scores)
        order = np.lexsort((-scores, query_idx))
        top_k_idx = order[
            find_run_boundaries(query_idx[order])[:-1, None] + np.arange(k)
        ]
        best_ids = ids[top_k_idx]
        best_scores = scores[top_k_idx]
        start = start + batch_size
    return best_ids, best_scores


def _columns(vectors: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the zero-padded vectors as `columns[dimension, vector]`."""
    vectors = vectors.sort_by("vec_id")
    embeddings = vectors["embedding"].combine_chunks()
    padded = np.zeros(len(embeddings) * dimensions)
    padded[
        concat_ranges(
            np.arange(len(embeddings)) * dimensions,
            embeddings.value_lengths().to_numpy(),
        )
    ] = embeddings.flatten().to_numpy()
    return vectors["vec_id"].to_numpy(), padded.reshape(-1, dimensions).T


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    exclude_self: bool,
    dimensions: int,
    block_dimensions: int,
    is_integral: bool,
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.int64() if is_integral else pa.float64(),
        }
    )
    if not (len(query_table) and len(candidate_table)):
        return schema.empty_table()
    inputs = [_columns(query_table, dimensions), _columns(candidate_table, dimensions)]
    # Process the highest-magnitude dimensions first, so the upper bounds tighten quickly.
    order = np.argsort(
        -math.prod(np.square(columns).mean(axis=1) for _, columns in inputs),
        kind="stable",
    )
    score_upper_bound = math.prod(
        np.linalg.norm(columns, axis=0).max() for _, columns in inputs
    )
    dtype = np.longdouble if is_integral and score_upper_bound >= 2**52 else np.float64
    queries, candidates = (
        ColumnarVectors.of(
            ids, columns[order].astype(dtype, copy=False), block_dimensions
        )
        for ids, columns in inputs
    )

    k = min(k, len(candidate_table))
    batches = (
        queries[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(query_table), _QUERY_BATCH_SIZE)
    )
    ids, scores = map(
        np.vstack,
        zip(
            *(_top_k_per_query(batch, candidates, k, exclude_self) for batch in batches)
        ),
    )
    is_filled = scores > -np.inf
    scores = scores[is_filled]
    if is_integral:
        scores = scores.clip(np.iinfo(np.int64).min, np.iinfo(np.int64).max).astype(
            np.int64
        )
    return pa.table(
        [queries.ids[np.nonzero(is_filled)[0]], ids[is_filled], scores], schema=schema
    )
