"""Weighted vote aggregation over array columns, for data that is many times larger once exploded.

Each input row has a key, a `choices` array and a matching array of integer `weights`. It is shuffled as a single
row and exploded only in the task that aggregates its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.session import estimate_task_count
from brookmill.skew import SALT_COLUMN, HotKeys, find_hot_keys


def sum_weighted_votes(
    df: DataFrame, hot_keys: HotKeys, estimated_votes: int
) -> DataFrame:
    """Sum the weights into `total`, grouped by the key columns of `hot_keys` and `choice`.

    The partition count scales with `estimated_votes` to keep task size bounded. Hot keys are salted by choice.
    """
    if hot_keys:
        split_votes_expr = "zip_with(choices, weights, (c, w) -> struct(array(c) AS choices, array(w) AS weights))"
        df = df.selectExpr(
            *hot_keys.keys,
            f"inline(IF({hot_keys.is_hot}, {split_votes_expr}, array(struct(choices, weights))))",
        )
        df = df.selectExpr(
            "*",
            f"pmod(xxhash64(get(choices, 0)), {hot_keys.piece_count}) AS {SALT_COLUMN}",
        )
    return (
        df.repartition(
            estimate_task_count(df.sparkSession, estimated_votes), *hot_keys.join_keys
        )
        .selectExpr(
            *hot_keys.join_keys,
            "weights",
            "posexplode_outer(choices) AS (position, choice)",
        )
        .filter("position IS NOT NULL")
        .groupBy(*hot_keys.join_keys, "choice")
        .agg(F.expr("sum(weights[position]) AS total"))
        .drop(SALT_COLUMN)
    )


def count_cooccurrences(df: DataFrame, key: str) -> DataFrame:
    """Return the `total` number of rows with each `key` in the first array and each `choice` in the second.

    `df` must consist of two array columns. It is scanned several times, so it should be materialized.
    """
    df = df.toDF("keys", "choices")
    sizes = df.selectExpr(
        "nvl(sum(size(keys)), 0)", "nvl(sum(bigint(size(keys)) * size(choices)), 0)"
    )
    key_count, pair_count = sizes.first()
    hot_keys = find_hot_keys(
        df.selectExpr(f"explode(keys) AS {key}", "choices").select(
            key, F.explode("choices")
        ),
        [key],
    )
    votes = df.repartition(estimate_task_count(df.sparkSession, key_count)).selectExpr(
        f"explode(keys) AS {key}",
        "choices",
        "array_repeat(1Y, size(choices)) AS weights",
    )
    return sum_weighted_votes(votes, hot_keys, pair_count)
