"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the directory of the corpus tables.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.llm import queries
from brookmill.llm.exact_dedup import drop_exact_duplicates
from brookmill.llm.simhash import drop_near_duplicates
from brookmill.session import materialize
from brookmill.skew import repartition_small_input


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Rows are scored on text alone."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(
        repartition_small_input(docs), queries.TOXICITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest id.

    Null text is treated as empty. Duplicate ids are kept once and null ids are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of SimHash matches. Texts with no words form one component."""
    return drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sampled documents in training order.

    A document appears once for each time it is sampled. Documents with no words are dropped.
    """
    wrapped_df = docs.selectExpr("doc_id", "source", "text", "struct(*) AS row")
    return queries.plan_curriculum(wrapped_df).stream().select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids as segments of training sequences.

    Null or empty text yields a single EOS token. Sequence ids follow the stored order of the mix, so reading
    by id preserves the curriculum for training.
    """
    return queries.pack_in_stored_order(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
