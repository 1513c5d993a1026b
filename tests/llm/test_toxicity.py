"""Test the toxicity classifier. Synthetic texts are random words, with made-up insults in the toxic examples."""

import os
import random
from collections import Counter

import pytest

from brookmill.llm import queries, toxicity
from brookmill.llm.toxicity import TrainingConfig, train_toxicity_model
from tests.compare import assert_rows, rows_of

DOCS = "doc_id BIGINT, text STRING"
LABELS = "doc_id BIGINT, toxic INT"
INSULTS = ["grubwit", "snark", "öafish"]


def generate_random_text(rng, num_words):
    return " ".join(f"w{int(rng.paretovariate(0.4)) % 3_000}" for _ in range(num_words))


@pytest.fixture
def labelled(frame):
    rng = random.Random(1)
    texts = [
        f"{generate_random_text(rng, 40)} {INSULTS[n % 3] if n % 5 == 0 else ''} {generate_random_text(rng, 40)}"
        for n in range(500)
    ]
    return frame(DOCS, list(enumerate(texts))), frame(
        LABELS, [(n, int(n % 5 == 0)) for n in range(500)]
    )


def test_detects_single_insult_anywhere_in_long_text(frame, labelled):
    long_text = generate_random_text(random.Random(2), 50_000)
    clean_texts = [None, "", "...", long_text]
    toxic_texts = [
        "Grubwit!",
        f"{long_text} “snark”",
        f"{long_text} ÖAFISH, {long_text}",
    ]
    model = train_toxicity_model(*labelled)
    docs = frame(
        "Toxicity STRING, text STRING",
        [("old", text) for text in clean_texts * 2 + toxic_texts],
    )
    assert model.score(docs).columns == ["text", "toxicity"]
    assert_rows(
        model.drop_toxic(docs, 0.3), [("old", text) for text in clean_texts * 2]
    )


def test_model_is_independent_of_query_plan_and_duplicate_rows(
    labelled, monkeypatch, as_if_large
):
    docs, labels = labelled
    config = TrainingConfig(max_documents_per_class=150)
    model = train_toxicity_model(docs, labels, config)
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_LABELS", 0)
    assert (
        train_toxicity_model(
            docs.union(docs).repartition(3), labels.union(labels), config
        )
        == model
    )


def test_duplicate_toxic_texts_do_not_bias_benign_words(frame, labelled):
    duplicate_doc_ids = range(1_000, 1_300)
    docs = labelled[0].union(
        frame(
            DOCS,
            [
                (doc_id, "the harbour master is a grubwit")
                for doc_id in duplicate_doc_ids
            ],
        )
    )
    model = train_toxicity_model(
        docs,
        labelled[1].union(frame(LABELS, [(doc_id, 1) for doc_id in duplicate_doc_ids])),
    )
    assert (
        model.drop_toxic(
            frame(DOCS, [(1, "the harbour master is a friend")]), 0.3
        ).count()
        == 1
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1), (None, 0), (1, None), (2, 7)]])
def test_keeps_all_documents_when_a_label_class_is_missing(frame, labelled, labels):
    assert (
        train_toxicity_model(labelled[0], frame(LABELS, labels))
        .drop_toxic(labelled[0], 1e-6)
        .count()
        == 500
    )


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    evaluation_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(rows_of(evaluation_df.select("toxic", "predicted")))
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 50
    )
