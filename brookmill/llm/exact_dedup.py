"""Exact deduplication using content-defined chunking, implemented with Spark SQL functions only.

Each text is split into content-defined chunks, and each chunk gets an identifier that is checked for hash collisions.
The ordered identifiers form the text's chunk recipe, so two texts are equal if and only if their recipes are equal.
Whole documents are never shuffled: each task shuffles its distinct chunks once for the collision check, and later
stages shuffle only identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.llm.frames import TEXT_BYTES, deduplicate_by_id, exclude_doc_ids
from brookmill.session import materialize
from brookmill.skew import lookup_join

# A chunk may end after five bytes whose two lowest bits match these values (about 1 in 1,024 positions).
_ANCHOR = (1, 2, 0, 3, 2)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and hashing settings. These affect performance only, not which duplicates are found.

    A chunk ends with the first anchor that starts at an offset between `min_bytes` and `max_bytes`, or after
    `max_bytes` if there is no such anchor.
    """

    min_bytes: int = 512
    max_bytes: int = 8192
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if not (1 <= self.min_bytes <= self.max_bytes and 1 <= self.digest_bits <= 64):
            raise ValueError(
                "Chunks need 1 <= min_bytes <= max_bytes and a digest of 1 to 64 bits."
            )

    def cut(self, content: Column) -> Column:
        """Split a binary column into chunks, returned as strings with one character per byte."""
        anchor_pattern = "".join(
            "[" + "".join(f"\\x{byte:02x}" for byte in range(bits, 256, 4)) + "]"
            for bits in _ANCHOR
        )
        chunk_pattern = rf"(?s).{{{self.min_bytes},{self.max_bytes}}}?(?:{anchor_pattern}|\z)|.{{1,{self.max_bytes}}}"
        return F.regexp_extract_all(
            F.decode(content, "ISO-8859-1"), F.lit(chunk_pattern), 0
        )


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group `docs` by identical `text` and return `doc_id`, `keep_id`, `group_size` and `kept` for each document.

    The largest id in each group is kept. Null text is treated as empty, and texts are compared in full regardless of
    length. Null and duplicate ids are handled by `deduplicate_by_id`. Other columns are ignored, and empty input
    returns no rows.
    """
    return _groups(deduplicate_by_id(docs), chunking)


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` keeps, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(docs, _groups(docs, chunking).filter("NOT kept"))


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Build each document's `recipe`, the ordered list of its chunk identifiers. `doc_id` must be unique.

    A chunk is identified by its digest. On a hash collision, the identifier also includes the chunk's bytes.
    """
    chunks = (
        docs.select(
            "doc_id",
            F.posexplode_outer(chunking.cut(F.expr(TEXT_BYTES))).alias(
                "position", "chunk"
            ),
        )
        .fillna({"position": 0, "chunk": ""})
        .selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64(chunk), {64 - chunking.digest_bits}) AS digest",
        )
    )
    chunks_per_digest = (
        chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    # Materialize so Spark knows this table is small and can join it without shuffling the chunks again.
    collisions = materialize(
        chunks_per_digest.filter("count > 1").selectExpr("digest", "true AS ambiguous")
    )
    return (
        chunks.join(collisions, "digest", "left")
        .selectExpr(
            "doc_id",
            "struct(position, digest, IF(ambiguous, chunk, '') AS content) AS identifier",
        )
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(identifier)) AS recipe"))
    )


def _groups(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    recipes = materialize(build_chunk_recipes(docs, chunking))
    groups = recipes.groupBy("recipe").agg(
        F.expr("max(doc_id) AS keep_id"), F.expr("count(1) AS group_size")
    )
    return lookup_join(
        recipes, materialize(groups.filter("group_size > 1")), ["recipe"]
    ).selectExpr(
        "doc_id",
        "nvl(keep_id, doc_id) AS keep_id",
        "nvl(group_size, 1) AS group_size",
        "nvl(keep_id, doc_id) = doc_id AS kept",
    )
