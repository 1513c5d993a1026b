"""Shard a corpus with proportional stratified interleaving, so each shard preserves the source distribution.

The rows of each source are shuffled and spaced evenly between 0 and 1. Sorting all rows by that fractional rank
interleaves the sources proportionally, so any contiguous range, and thus any shard, matches the overall distribution.
The ordering is computed on ids only; the texts are joined back afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from brookmill.llm.frames import (
    SOURCE_KEY,
    deduplicate_by_id,
    compute_cumulative_offsets,
    uniform,
    with_decisions,
)


def shard_documents(docs: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Assign each document a zero-based `shard` and a zero-based position within that shard, `slot`.

    `docs` must have `doc_id` and `source` columns. Shard sizes differ by at most one row and slots are contiguous.
    The result depends only on the ids, the sources and `seed`; ties are broken by ascending id. A null source is
    treated as its own stratum, and texts are passed through unread. Existing `shard` or `slot` columns are replaced.
    Ids are handled by `deduplicate_by_id`. If there are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    docs = deduplicate_by_id(docs)
    source_offsets = compute_cumulative_offsets(
        docs.selectExpr(
            "doc_id",
            f"{SOURCE_KEY} AS stratum",
            f"{uniform(seed, 'doc_id')} AS fraction",
            "1L AS size",
        )
    )
    # Shift each source by its own random amount. Otherwise all single-row sources would cluster at the midpoint.
    fractional_rank = f"(offset + {uniform(seed, 'stratum')}) / total"
    interleaved = compute_cumulative_offsets(
        source_offsets.selectExpr(
            "doc_id", "0 AS stratum", f"{fractional_rank} AS fraction", "size"
        )
    )
    assignments = interleaved.selectExpr(
        "*", f"CAST(offset * {num_shards} DIV total AS INT) AS shard"
    ).selectExpr(
        "doc_id",
        "shard",
        f"offset - (shard * total + {num_shards - 1}) DIV {num_shards} AS slot",
    )
    return with_decisions(docs, assignments)


def write_shards(sharded_docs: DataFrame, output_path: str) -> None:
    """Write the output of `shard_documents` as Parquet, partitioned by `shard`. `output_path` must not exist.

    A large shard is written by multiple tasks. Reading its files in part-number order yields the rows in slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_path)
