import random
import string

import pytest
from pyspark.sql import functions as F

from brookmill.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_rows, rows_of

SCHEMA = "doc_id BIGINT, text STRING"
RANDOM_TEXT = "".join(
    random.Random(1).choices(string.ascii_lowercase + " \né🙂", k=40_000)
)


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(2, 3, digest_bits=1),
        ChunkingConfig(16, 64, digest_bits=6),
    ],
)
def test_duplicate_groups_are_exact_despite_hash_collisions(frame, any_size, chunking):
    prefix = RANDOM_TEXT[:3_000]
    texts = [
        None,
        "",
        " ",
        "abcdef",
        "defabc",
        "abcabc",
        "abc",
        prefix,
        prefix + " ",
        prefix[:-1] + "!",
        "é",
        "é",
    ]
    rows = list(enumerate(texts * 2 + [prefix] * 30 + ["alone"]))
    groups = [
        [doc_id for doc_id, other_text in rows if (other_text or "") == (text or "")]
        for _, text in rows
    ]
    expected = [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in enumerate(groups)
    ]
    assert_rows(find_exact_duplicates(frame(SCHEMA, rows), chunking), expected)


def test_chunking_is_lossless_and_stable_after_insertion(frame):
    docs = frame(
        SCHEMA, [(1, RANDOM_TEXT), (2, "A new opening. " + RANDOM_TEXT)]
    ).orderBy("doc_id")
    (original_chunks,), (shifted_chunks,) = rows_of(
        docs.select(ChunkingConfig().cut(F.col("text").cast("binary")))
    )
    assert "".join(original_chunks).encode("latin-1") == RANDOM_TEXT.encode()
    assert (
        len(original_chunks) > 15
        and len(set(original_chunks) - set(shifted_chunks)) <= 2
    )


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(spark):
    docs = spark.sql("VALUES (1, X'61FF'), (2, X'61FE'), (3, X'61FE')").selectExpr(
        "col1 doc_id", "string(col2) text"
    )
    assert_rows(
        find_exact_duplicates(docs).select("doc_id", "keep_id"),
        [(1, 1), (2, 3), (3, 3)],
    )


def test_deduplication_keeps_all_columns_and_one_row_per_id(frame):
    rows = [("x", 1, "a"), *[("y", 2, "a")] * 2, ("z", 3, None), ("z", None, "b")]
    assert_rows(
        drop_exact_duplicates(frame(f"kept STRING, {SCHEMA}", rows)),
        [("y", 2, "a"), ("z", 3, None)],
    )
