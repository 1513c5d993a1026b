"""Test each query on the sample corpus, an edge-case corpus with conflicting column names, and an empty corpus."""

import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from brookmill.llm import duckdb_sql, queries
from brookmill.llm.segments import resolve_tokenizer_path
from tests.compare import assert_matches_sql, assert_rows, rows_of
from tests.llm import brute_force


def test_top_k_neighbours(spark, corpus_dir, corpus):
    assert_matches_sql(
        queries.top_k_neighbours(spark, corpus_dir),
        corpus,
        duckdb_sql.TOP_K_INNER_PRODUCTS,
    )


def test_stratified_shards(spark, corpus_dir, texts):
    rows = rows_of(queries.stratified_shards(spark, corpus_dir))
    slots_by_shard = [[] for _ in range(24)]
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, size, checksum, strategy, shard, slot, grown in rows:
        text_bytes = texts[doc_id].encode()
        assert (size, checksum, strategy, grown) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "rows",
            None,
        )
        slots_by_shard[shard].append(slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_exact_duplicates(spark, corpus_dir, corpus):
    assert_matches_sql(
        queries.exact_duplicates(spark, corpus_dir),
        corpus,
        duckdb_sql.EXACT_DUPLICATE_GROUPS,
    )


def test_curriculum_mix(spark, corpus_dir, corpus):
    mix_table = queries.curriculum_mix(spark, corpus_dir).toArrow()
    assert_matches_sql(
        mix_table.select(["doc_id", "size", "source_size"]),
        corpus,
        duckdb_sql.WORDS_PER_DOCUMENT_AND_SOURCE,
    )
    source_by_id = dict(corpus.sql("SELECT doc_id, source FROM documents").fetchall())
    rows_by_source = defaultdict(list)
    for row in mix_table.to_pylist():
        rows_by_source[source_by_id[row["doc_id"]]].append(row)
    sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = brute_force.compute_target_sizes(
        {source: rows_by_source[source][0]["source_size"] for source in sources},
        weights,
        1.5,
        2,
    )
    for source, rows in rows_by_source.items():
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def test_license_scan(spark, corpus_dir, texts):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for notice, license_id in notices.items()
                if notice in text.split("\n")
            )
            or None,
        )
        for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.license_scan(spark, corpus_dir).select("doc_id", "licenses"), expected
    )


def test_toxicity_scores(spark, corpus_dir, texts):
    rows = rows_of(queries.toxicity_scores(spark, corpus_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    assert len({(texts[doc_id], score) for doc_id, _, score, _ in rows}) == len(
        set(texts.values())
    )


def test_simhash_near_duplicates(spark, corpus_dir, texts):
    fingerprints = {
        doc_id: brute_force.compute_simhash(text) for doc_id, text in texts.items()
    }
    components = brute_force.find_connected_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows(queries.simhash_near_duplicates(spark, corpus_dir), expected)


def test_retrieval_packing(spark, corpus_dir, texts):
    pieces = queries.pack_for_training(
        queries.read_table(spark, corpus_dir, "documents")
    ).collect()
    brute_force.assert_valid_packing(pieces, list(texts.items()), window=2048)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    assert Counter(rows_of(queries.retrieval_packing(spark, corpus_dir))) == Counter(
        piece[:-1] for piece in pieces
    )


def test_token_counts(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_rows(queries.token_counts(spark, corpus_dir), expected)


def test_url_verdicts(spark, corpus_dir, corpus):
    verdict_table = queries.url_verdicts(spark, corpus_dir).toArrow()
    assert_matches_sql(
        verdict_table.select(["page_id", "host", "path", "rule"]),
        corpus,
        duckdb_sql.MATCHING_URL_RULES,
    )
    verdicts_by_rule = {
        rule["host"] + rule["path"]: [rule["verdict"]] for rule in queries.URL_RULES
    }
    assert all(
        row["verdict"] in verdicts_by_rule.get(row["rule"], ["allow", "block"])
        for row in verdict_table.to_pylist()
    )
