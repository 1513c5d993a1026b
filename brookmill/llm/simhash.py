"""Near-duplicate detection with SimHash, using pivot distance tables to find similar fingerprints.

Each task computes the Hamming distances from its fingerprints to a set of reference fingerprints (pivots). By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their distance.
This prunes almost all pairs, and the rest are verified. Each task returns a spanning forest rather than all its pairs.

Identical fingerprints are deduplicated first. If the rest do not fit in one table, they are partitioned into
overlapping cells so that every matching pair shares at least one. Dense clusters are split repeatedly, never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.llm.arrays import iter_with_memory_release
from brookmill.llm.frames import (
    TEXT_BYTES,
    deduplicate_by_id,
    configure_arrow_batch_size,
    exclude_doc_ids,
)
from brookmill.operators.components import connected_components
from brookmill.session import materialize, materialize_with_count
from brookmill.skew import repartition_small_input, lookup_join

_SHINGLE_BATCH_SIZE = 32_768
_TABLE_ROW_BATCH_SIZE = 128


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. `pivots` and `table_rows` affect performance but not the result."""

    shingle_words: int = 3
    max_distance: int = 3
    hash_seed: int = 42
    pivots: int = 24
    table_rows: int = 4096

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.pivots) < 1 or self.max_distance < 0:
            raise ValueError(
                "SimHash needs at least one word per shingle, one pivot and a distance of 0."
            )
        if self.table_rows < 2**self.max_distance:
            raise ValueError(
                "A table must hold 2 ** max_distance rows, since so many cannot always be split."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash of `text`: the bits set in more than half its shingles' XXH64 hashes, counting repeats.

        Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than `shingle_words`
        is treated as a single shingle. A text with no words has fingerprint 0.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, shift, None)
                for shift in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(self.hash_seed)
            ),
            "<u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )


def find_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each document's `doc_id`, the BIGINT `fingerprint` of its `text`, and its `component_id`.

    `component_id` is the smallest id in the document's connected component, including its own. Null and empty texts
    have fingerprint 0 and are matched like any other text. Ids are handled by `deduplicate_by_id`, other columns are
    ignored, and empty input returns no rows.
    """
    return group_fingerprints(
        _compute_fingerprints(deduplicate_by_id(docs), simhash), simhash
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs,
        group_fingerprints(_compute_fingerprints(docs, simhash), simhash).filter(
            "doc_id <> component_id"
        ),
    )


def group_fingerprints(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Assign a `component_id` to each (`doc_id`, `fingerprint`) row. `doc_id` must be unique."""
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.expr("min(doc_id) AS node"))
    )

    def build_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        node_ids = cell["node"].to_numpy()
        roots = _find_component_roots(
            len(node_ids),
            find_pairs_within_distance(
                cell["fingerprint"].to_numpy().view(np.uint64), simhash
            ),
        )
        is_non_root = roots != np.arange(len(node_ids))
        return pa.table(
            {"node": node_ids[is_non_root], "root": node_ids[roots[is_non_root]]}
        )

    edges = (
        _partition_into_cells(nodes, simhash)
        .groupBy("cell")
        .applyInArrow(build_edges, "node BIGINT, root BIGINT")
    )
    labels = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "fingerprint", "nvl(component, node) AS component_id"
    )
    return lookup_join(fingerprints, materialize(labels), ["fingerprint"], "inner")


def find_pairs_within_distance(
    fingerprints: np.ndarray, simhash: SimHash
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs whose fingerprints have a Hamming distance of at most `max_distance`."""
    for pairs in find_candidate_pairs(fingerprints, simhash):
        distances = np.bitwise_count(
            fingerprints[pairs[:, 0]] ^ fingerprints[pairs[:, 1]]
        )
        yield pairs[distances <= simhash.max_distance]


def find_candidate_pairs(
    fingerprints: np.ndarray, simhash: SimHash
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs whose pivot-based distance lower bound is at most `max_distance`."""
    pivots = np.random.default_rng(0).integers(0, 2**64, simhash.pivots, np.uint64)
    pivot_table = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    # Sort by distance to the first pivot, so each fingerprint's candidates lie in a short range after it.
    order = np.argsort(pivot_table[0], kind="stable")
    pivot_table = np.ascontiguousarray(pivot_table[:, order])
    for start in range(0, len(order), _TABLE_ROW_BATCH_SIZE):
        batch = pivot_table[:, start : start + _TABLE_ROW_BATCH_SIZE]
        end = np.searchsorted(
            pivot_table[0], int(batch[0, -1]) + simhash.max_distance, "right"
        )
        lower_bounds = np.zeros((batch.shape[1], end - start), np.int8)
        for batch_distances, candidate_distances in zip(
            batch, pivot_table[:, start:end]
        ):
            np.maximum(
                lower_bounds,
                np.abs(batch_distances[:, None] - candidate_distances),
                out=lower_bounds,
            )
        pairs = np.column_stack(
            np.divmod(np.flatnonzero(lower_bounds <= simhash.max_distance), end - start)
        )
        yield order[start + pairs[pairs[:, 0] < pairs[:, 1]]]


def _find_component_roots(
    num_nodes: int, pair_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    for pairs in pair_batches:
        while len(pairs := roots[pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]]):
            np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
    return roots


def _compute_fingerprints(docs: DataFrame, simhash: SimHash) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            fingerprints = pa.array(
                [simhash.fingerprint(text.as_py()) for text in batch["text"]],
                pa.int64(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    configure_arrow_batch_size(docs.sparkSession)
    texts = repartition_small_input(
        docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_BYTES} AS text")
    )
    return texts.mapInArrow(fingerprint_batches, "doc_id BIGINT, fingerprint BIGINT")


def _partition_into_cells(nodes: DataFrame, simhash: SimHash) -> DataFrame:
    """Assign nodes to cells of at most `table_rows` rows, so that any two within `max_distance` share a `cell`.

    The bits that vary within an oversized cell are split round-robin into `max_distance + 1` bands. By the pigeonhole
    principle, two matching fingerprints agree on some band, so hashing by each band co-locates them at least once.
    """
    num_bands = simhash.max_distance + 1
    varying_bits_sql = "filter(sequence(0, 63), bit -> getbit(bit_or(fingerprint) ^ bit_and(fingerprint), bit) = 1)"
    mask_sql = f"aggregate(filter(bits, (bit, n) -> n % {num_bands} = hand), 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    assignments = materialize(nodes.selectExpr("0L AS cell", "fingerprint", "node"))
    finalized = []
    while True:
        oversized_cells, oversized_count = materialize_with_count(
            assignments.groupBy("cell")
            .agg(F.expr("count(1) AS size"), F.expr(f"{varying_bits_sql} AS bits"))
            .filter(f"size > {simhash.table_rows}")
            .selectExpr(
                "cell",
                f"ceil(4 * size / {simhash.table_rows}) AS parts",
                f"transform(sequence(0, {num_bands - 1}), hand -> {mask_sql}) AS masks",
            )
        )
        if not oversized_count:
            return reduce(DataFrame.union, finalized, assignments)
        with_masks = lookup_join(assignments, oversized_cells, ["cell"])
        finalized.append(with_masks.filter("masks IS NULL").select(assignments.columns))
        assignments = materialize(
            with_masks.selectExpr("*", "explode(masks) AS mask").selectExpr(
                "xxhash64(cell, mask, pmod(xxhash64(cell, fingerprint & mask), parts)) AS cell",
                "fingerprint",
                "node",
            )
        )
