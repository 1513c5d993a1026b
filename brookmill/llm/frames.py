"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.session import materialize
from brookmill.skew import lookup_join
from brookmill.sqltext import join_quoted_names, quote, quote_all

logger = logging.getLogger(__name__)

TEXT_BYTES = "CAST(nvl(text, '') AS BINARY)"
# Null-safe join key for `source`: null is treated as a distinct source.
SOURCE_KEY = "nvl('=' || source, '')"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, as the JVM and Python each hold several copies."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def uniform(*exprs: object) -> str:
    """Return SQL that hashes the given expressions to a deterministic pseudorandom number strictly between 0 and 1."""
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, exprs))}), 12) + 0.5D) / {1 << 52}D)"


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per non-null id, for operators whose results are keyed by id.

    Among rows that share an id, the one with the greatest JSON representation is kept.
    Only the ids are shuffled unless duplicates are found.
    """
    key = quote(id_column)
    non_null_df = df.filter(f"{key} IS NOT NULL")
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    logger.warning("Some values of %s repeat; one row stands for each.", id_column)
    row_sql = f"struct({join_quoted_names(df.columns)})"
    return materialize(
        non_null_df.groupBy(key)
        .agg(F.expr(f"max_by({row_sql}, to_json({row_sql})) AS chosen"))
        .select("chosen.*")
    )


def with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join `decisions` to `docs` on `doc_id`, appending its other columns and replacing any with the same name."""
    decision_columns = [name for name in decisions.columns if name != "doc_id"]
    base_df = docs.drop(*decision_columns)
    return base_df.join(decisions, "doc_id").select(
        *quote_all([*base_df.columns, *decision_columns])
    )


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs` on `doc_id`. Texts are not shuffled if Spark can broadcast the ids."""
    return docs.join(
        materialize(excluded_docs.select("doc_id")), "doc_id", "left_anti"
    ).select(*quote_all(docs.columns))


def compute_cumulative_offsets(df: DataFrame) -> DataFrame:
    """Compute the cumulative sum of `size` within each `stratum`, ordered by `fraction` and `doc_id`.

    Returns `doc_id`, `stratum`, `size`, the row's starting `offset` and the `total` size of its stratum.
    `fraction` must be uniformly distributed between 0 and 1. A stratum of n rows is then summed in sqrt(n) buckets of
    about sqrt(n) rows each, which keeps tasks small even for the largest stratum.
    """
    df = materialize(df.select("doc_id", "stratum", "fraction", "size"))
    stratum_stats = df.groupBy("stratum").agg(
        F.expr("sum(size) AS total"), F.expr("ceil(sqrt(count(1))) AS parts")
    )
    bucketed_df = lookup_join(
        df, materialize(stratum_stats), ["stratum"], "inner"
    ).selectExpr("*", "floor(fraction * parts) AS part")
    bucket_offsets = (
        bucketed_df.groupBy("stratum", "part")
        .agg(F.expr("sum(size) AS mass"))
        .selectExpr(
            "stratum",
            "part",
            "sum(mass) OVER (PARTITION BY stratum ORDER BY part) - mass AS part_start",
        )
    )
    local_offset_sql = "sum(size) OVER (PARTITION BY stratum, part ORDER BY fraction, doc_id ROWS UNBOUNDED PRECEDING) - size"
    return bucketed_df.join(bucket_offsets, ["stratum", "part"]).selectExpr(
        "doc_id",
        "stratum",
        "size",
        f"part_start + {local_offset_sql} AS offset",
        "total",
    )
