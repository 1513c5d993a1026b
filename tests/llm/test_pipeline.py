from collections import Counter
from itertools import batched

import corpus_pipeline
from brookmill.llm import queries
from brookmill.llm.queries import read_table, toxicity_scores
from brookmill.session import materialize
from tests.compare import rows_of
from tests.llm import brute_force


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, texts, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()

    documents = read_table(spark, corpus_dir, "documents")
    original_by_id = {row[0]: row for row in rows_of(documents)}
    stage_outputs = [rows_of(df) for df in materialized_dfs[:-1]]
    assert all(df.dtypes == documents.dtypes for df in materialized_dfs[:-1])
    assert all(row == original_by_id[row[0]] for rows in stage_outputs for row in rows)
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row[0] for row in rows] for rows in stage_outputs
    )

    assert Counter(non_toxic_ids) == Counter(
        row[0] for row in rows_of(toxicity_scores(spark, corpus_dir)) if not row[-1]
    )
    assert sorted(exact_dedup_ids) == sorted(
        {texts[doc_id]: doc_id for doc_id in sorted(non_toxic_ids)}.values()
    )
    components = brute_force.find_connected_components(
        {
            doc_id: brute_force.compute_simhash(texts[doc_id])
            for doc_id in exact_dedup_ids
        }
    )
    assert sorted(near_dedup_ids) == sorted(set(components.values()))
    assert set(mixed_ids) <= set(near_dedup_ids) and set(
        Counter(mixed_ids).values()
    ) <= {1, 2}
    if len(near_dedup_ids) > 100:
        word_counts = {
            doc_id: len(brute_force.split_words(texts[doc_id]))
            for doc_id in near_dedup_ids
        }
        assert (
            1.45
            < sum(map(word_counts.get, mixed_ids)) / sum(word_counts.values())
            < 1.55
        )
    brute_force.assert_valid_packing(
        pieces, [(doc_id, texts[doc_id]) for doc_id in mixed_ids], window=2048
    )


def test_stages_handle_null_and_duplicate_ids(spark, frame, sample_dir):
    rows = [
        (None, "no id", None),
        *[(1, "said twice", "a")] * 2,
        (2, "first", "a"),
        (2, "second", "a"),
    ]
    docs = frame("doc_id BIGINT, text STRING, source STRING", rows)
    counts = {
        name: stage(spark, docs, sample_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts == {
        "toxicity": 5,
        "exact_dedup": 2,
        "simhash_near_dedup": 2,
        "mixing": 3,
        "packing": 5,
    }


def test_packed_sequences_follow_mix_order(
    spark, frame, sample_dir, monkeypatch, configure
):
    monkeypatch.setattr(queries, "MIN_DOCUMENTS_PER_PHASE", 150)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (doc_id, f"word{doc_id % 7} and word{doc_id}", "ab"[doc_id % 2])
        for doc_id in range(400)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, frame("doc_id BIGINT, text STRING, source STRING", rows), sample_dir
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, materialize(mixed_df), sample_dir
    ).orderBy("sequence_id", "offset")
    mixed_ids, packed_ids = (
        [row.doc_id for row in df.collect()]
        for df in (mixed_df, packed_df.filter("start = 0"))
    )
    assert len(mixed_ids) == 600
    assert list(map(Counter, batched(packed_ids, 150))) == list(
        map(Counter, batched(mixed_ids, 150))
    )
