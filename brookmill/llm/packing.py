"""Sequence packing that uses lexical retrieval to place related documents in the same training sequence.

Documents are tokenized once and partitioned by vocabulary similarity into shards of bounded size. Each shard builds a
BM25 index. A context window starts with a seed document and is filled with its highest-ranked unused neighbours. A
neighbour that overflows the window is split, and its remainder seeds the next window, so only the last sequence in a
shard needs padding.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brookmill.llm.arrays import (
    pack_binary,
    release_memory,
    iter_with_memory_release,
    slices_by_size,
    unpack_binary,
)
from brookmill.llm.bm25 import InvertedIndex, TermExtractor
from brookmill.llm.frames import TEXT_BYTES, configure_arrow_batch_size, uniform
from brookmill.llm.segments import SLICE_BYTES, SegmentLookup
from brookmill.llm.token_ids import SegmentEncoder
from brookmill.session import materialize
from brookmill.skew import repartition_small_input

# Documents are routed by the MinHash of their terms modulo this value, which bounds the routing table size.
NUM_TOPICS = 65_536

# Each shard gets its own task up to this limit. Beyond it, tasks process several shards sequentially.
_MAX_TASKS = 200_000

_PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"


@dataclass(frozen=True)
class Packing:
    """Configuration for `pack_documents`.

    Attributes:
        end_id: id of the end token appended to each document.
        window: number of tokens in a full sequence.
        shard_tokens: approximate number of tokens each task indexes and packs. Neighbours come from the seed's shard.
        query_terms: number of the seed document's highest-weighted terms used in the initial query.
        phases: number of equal-width `position` ranges a curriculum is split into. Each is packed independently.
    """

    end_id: int
    window: int = 2048
    shard_tokens: int = 3_000_000
    query_terms: int = 32
    seed: int = 0
    phases: int = 1

    def __post_init__(self) -> None:
        if min(self.window, self.shard_tokens, self.query_terms) < 1 or self.end_id < 0:
            raise ValueError(
                "window, shard_tokens and query_terms must be at least 1, and end_id at least 0."
            )
        if not 1 <= self.phases <= NUM_TOPICS:
            raise ValueError(f"There must be 1 to {NUM_TOPICS} phases.")

    @property
    def topics_per_phase(self) -> int:
        return NUM_TOPICS // self.phases


def pack_documents(docs: DataFrame, tokenizer_path: str, config: Packing) -> DataFrame:
    """Tokenize each `text`, split it into pieces and assign them to sequences. Returns one row per piece.

    Each row has the `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`, its `sequence_id`,
    its `offset` in that sequence, and its token `ids` as little-endian uint32 values. The upper 32 bits of
    `sequence_id` hold the shard id. `tokenizer_path` points to a JSON file in the `tokenizers` library format.

    Every row is packed in full, even if its id is null or duplicated (e.g. after upsampling), but a row is never
    selected as a neighbour of its own duplicate. Null or empty text produces only the end token, and long texts span
    multiple sequences. Ties are broken by a seeded hash. Other columns are ignored, and empty input returns no rows.

    With multiple `phases`, `docs` needs a `position` column from 0 to 1, as produced by `Curriculum.stream`. Sequences
    never mix phases, and sorting them by id preserves phase order. Null, NaN and negative positions are assigned to
    the first phase, and positions of 1 or more to the last.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    vocab_size = max(config.end_id, *tokenizer.get_vocab().values()) + 1
    id_dtype = np.dtype(np.uint16 if vocab_size <= 2**16 else np.uint32)
    extractor_state = spark.sparkContext.broadcast(
        vars(TermExtractor.of(tokenizer, vocab_size))
    )
    lookup = SegmentLookup(
        spark, tokenizer_path, partial(SegmentEncoder, id_dtype.char), pa.large_binary()
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            row_offset = 0
            for texts in slices_by_size(batch["text"], SLICE_BYTES):
                columns = _tokenize(
                    texts,
                    lookup,
                    TermExtractor(**extractor_state.value),
                    id_dtype,
                    config.end_id,
                )
                rows = batch.slice(row_offset, len(texts))
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "phase": rows["phase"], **columns}
                )
                row_offset += len(texts)

    def pack(shard: pa.Table) -> pa.Table:
        # The worker may still hold the segment cache and buffers from earlier tokenization tasks.
        gc.collect()
        release_memory()
        return _pack_shard(
            shard, TermExtractor(**extractor_state.value), id_dtype, config
        )

    phase_sql = _phase_index_sql(config.phases)
    topics_per_phase = config.topics_per_phase
    tokenized = materialize(
        repartition_small_input(
            docs.selectExpr(
                "CAST(doc_id AS BIGINT) AS doc_id",
                f"{phase_sql} AS phase",
                f"{TEXT_BYTES} AS text",
            )
        )
        .mapInArrow(
            tokenize, "doc_id BIGINT, phase INT, ids BINARY, tokens BIGINT, topic INT"
        )
        .selectExpr(
            "doc_id",
            "ids",
            "tokens",
            f"phase * {topics_per_phase} + topic % {topics_per_phase} AS topic",
        )
        .withColumn("row_hash", F.xxhash64(F.lit(config.seed), "doc_id", "ids"))
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    return (
        _with_shards(tokenized, config)
        .groupBy("shard")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, window_size: int, pad_id: int) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into sequences.

    Returns `sequence_id`, the unpadded `length`, `piece_offsets` and `ids`. Sequences are padded to `window_size`
    unless their length is a power of two, since those already batch well.
    """
    padded_bytes = F.expr(
        f"CAST(4 * IF(bit_count(length) = 1, length, {window_size}) AS INT)"
    )
    concatenated_ids = F.expr(
        "aggregate(pieces.ids, X'', (so_far, ids) -> so_far || ids)"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.expr("sum(length) AS length"),
            F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
        )
        .select(
            "sequence_id",
            "length",
            F.col("pieces.offset").alias("piece_offsets"),
            F.call_function(
                "rpad",
                concatenated_ids,
                padded_bytes,
                F.lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
        )
    )


def compute_retrieval_order(
    index: InvertedIndex, lengths: list[int], row_hashes: list[int], config: Packing
) -> list[int]:
    """Return a shard's document indices in packing order, greedily filling each window with BM25 neighbours."""
    unused = np.ones(len(lengths), bool)
    order, remaining_capacity = [], 0
    for seed_doc in range(len(lengths)):
        if not unused[seed_doc]:
            continue
        unused[seed_doc] = False
        order.append(seed_doc)
        remaining_capacity = (remaining_capacity - lengths[seed_doc]) % config.window
        while remaining_capacity:
            window_hashes = {row_hashes[order[-1]]}
            for neighbour in index.neighbours(order[-1], unused, config.query_terms):
                if row_hashes[neighbour] not in window_hashes:
                    window_hashes.add(row_hashes[neighbour])
                    unused[neighbour] = False
                    order.append(neighbour)
                    remaining_capacity -= lengths[neighbour]
                    if remaining_capacity <= 0:
                        break
            if remaining_capacity > 0:
                break
            remaining_capacity %= config.window
    return order


def _phase_index_sql(num_phases: int) -> str:
    """Return SQL for a row's zero-based phase index. `position` is not required for a single phase."""
    progress_sql = "greatest(nanvl(CAST(position AS DOUBLE), 0), 0)"
    return (
        f"CAST(least({progress_sql} * {num_phases}, {num_phases - 1}) AS INT)"
        if num_phases > 1
        else "0"
    )


def _tokenize(
    texts: pa.Array,
    lookup: SegmentLookup,
    extractor: TermExtractor,
    id_dtype: np.dtype,
    end_id: int,
) -> dict[str, pa.Array]:
    encoded, first_segment_indices = lookup(texts)
    data, segment_offsets = unpack_binary(encoded)
    ids = data.view(id_dtype)
    doc_offsets = segment_offsets[first_segment_indices] // id_dtype.itemsize
    terms, term_offsets = extractor.terms(ids, doc_offsets)
    topics = [
        terms[start:end].min(initial=2**32 - 1) % NUM_TOPICS
        for start, end in pairwise(term_offsets)
    ]
    ids = np.insert(ids, doc_offsets[1:], end_id)
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))
    return {
        "ids": pack_binary(ids, doc_offsets).cast(pa.binary()),
        "tokens": pa.array(np.diff(doc_offsets)),
        "topic": pa.array(topics, pa.int32()),
    }


def _with_shards(tokenized: DataFrame, config: Packing) -> DataFrame:
    """Assign rows to shards using cumulative token counts over topics, and repartition by shard.

    Each row is hashed to an offset within its topic's token range, so a large topic spans as many shards as needed.
    The hash is salted with the row number only for rows with enough duplicates to skew a shard.
    Phases are separated by a gap of one shard's length so that no shard spans two phases.
    """
    shard_tokens = config.shard_tokens
    phase_gap_sql = f"(topic DIV {config.topics_per_phase}) * {shard_tokens}"
    topic_ranges = (
        tokenized.groupBy("topic")
        .agg(F.expr("sum(tokens) AS extent"))
        .selectExpr(
            "*",
            f"sum(extent) OVER (ORDER BY topic) - extent + {phase_gap_sql} AS origin",
        )
    )
    skewed_hashes = materialize(
        tokenized.groupBy("row_hash")
        .agg(F.expr(f"sum(tokens) - max(tokens) > {shard_tokens // 8} AS crowding"))
        .filter("crowding")
    )
    num_shards = tokenized.selectExpr(
        f"nvl(sum(tokens), 0) DIV {shard_tokens} + {config.phases}"
    ).first()[0]
    offset_sql = (
        f"origin + floor({uniform('row_hash', 'IF(crowding, row_no, 0)')} * extent)"
    )
    return (
        tokenized.join(F.broadcast(topic_ranges), "topic")
        .join(skewed_hashes, "row_hash", "left")
        .selectExpr(
            f"CAST(({offset_sql}) DIV {shard_tokens} AS INT) AS shard",
            "row_hash",
            "doc_id",
            "ids",
        )
        .repartitionById(min(num_shards, _MAX_TASKS), "shard")
    )


def _pack_shard(
    shard: pa.Table, extractor: TermExtractor, id_dtype: np.dtype, config: Packing
) -> pa.Table:
    def unpack_tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = unpack_binary(table["ids"].combine_chunks())
        return data.view(id_dtype), byte_offsets // id_dtype.itemsize

    shard = shard.sort_by("row_hash")
    ids, doc_offsets = unpack_tokens(shard)
    index = InvertedIndex(*extractor.terms(ids, doc_offsets))
    shard = shard.take(
        compute_retrieval_order(
            index, np.diff(doc_offsets).tolist(), shard["row_hash"].to_pylist(), config
        )
    )

    ids, doc_offsets = unpack_tokens(shard)
    split_points = np.union1d(doc_offsets, np.arange(0, len(ids), config.window))
    piece_starts = split_points[:-1]
    row_indices = np.searchsorted(doc_offsets, piece_starts, "right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(row_indices),
            "start": piece_starts - doc_offsets[row_indices],
            "length": np.diff(split_points),
            "doc_tokens": np.diff(doc_offsets)[row_indices],
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + piece_starts // config.window,
            "offset": piece_starts % config.window,
            "ids": pack_binary(ids.astype("<u4"), split_points).cast(pa.binary()),
        }
    )
