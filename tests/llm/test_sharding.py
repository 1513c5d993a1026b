from collections import Counter

import pyarrow.parquet as pq
import pytest

from brookmill.llm.sharding import shard_documents, write_shards
from tests.compare import assert_rows, rows_of


@pytest.fixture
def docs(spark):
    """Return documents with skewed sources: 1,200 share a hot key, 600 are null, 400 are empty and 200 are unique."""
    source_expr = "CASE WHEN id < 1200 THEN 'hot' WHEN id < 1800 THEN NULL WHEN id < 2200 THEN '' ELSE string(id) END"
    return spark.range(2_400).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "'text ' || id AS text"
    )


def test_shards_are_stratified_by_source(docs, any_size):
    counts = Counter(
        rows_of(
            shard_documents(docs, 8).selectExpr(
                "shard", "IF(source RLIKE '[0-9]', 'rare', source)"
            )
        )
    )
    for shard in range(8):
        source_counts = [counts[shard, source] for source in ("hot", None, "", "rare")]
        assert (
            sum(source_counts) == 300
            and source_counts[:3] == pytest.approx([150, 75, 50], rel=0.05)
            and 12 < source_counts[3] < 38
        )


def test_order_depends_on_seed_but_not_partitioning(docs):
    baseline = rows_of(shard_documents(docs, 5))
    assert_rows(shard_documents(docs.repartition(3), 5), baseline)
    assert len(set(rows_of(shard_documents(docs, 5, seed=1))) & set(baseline)) < 20


def test_shards_are_written_in_slot_order(docs, tmp_path):
    write_shards(shard_documents(docs, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(800))
        assert all(row["text"] == f"text {row['doc_id']}" for row in rows)


def test_deduplicates_ids_and_replaces_existing_slot_column(frame):
    docs = frame(
        "SLOT STRING, doc_id INT, source STRING",
        [("x", 1, "a"), ("x", 1, "b"), ("x", None, "a")],
    )
    assert_rows(shard_documents(docs, 4), [(1, "b", 0, 0)])
