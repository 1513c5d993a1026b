"""Approximate aggregations using fixed-size, mergeable sketches. Each takes one pass and shuffles only sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.sqltext import quote

# 2^14 registers give a standard error of 0.8% in 8 kB.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The count error of a frequent-items sketch is at most about 3.5 / counters of the total row count.
_COUNTERS_PER_HEAVY_KEY = 32


def approx_distinct_per_period(
    df: DataFrame, date_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the `row_count` and approximate distinct count per `period`: each day, each month and `all`.

    One HyperLogLog sketch is built per day; longer periods are unions of the daily sketches.
    """
    sketch = F.expr(
        f"hll_sketch_agg({quote(value_col)}, {DISTINCT_SKETCH_BITS}) AS sketch"
    )
    estimate = F.expr(
        f"hll_sketch_estimate(hll_union_agg(sketch)) AS {quote(output_col)}"
    )
    date_str = f"CAST({quote(date_col)} AS STRING)"
    return (
        df.groupBy(date_col)
        .agg(F.expr("count(1) AS row_count"), sketch)
        .selectExpr(
            f"explode(array({date_str}, substr({date_str}, 1, 7), 'all')) AS period",
            "row_count",
            "sketch",
        )
        .groupBy("period")
        .agg(F.expr("sum(row_count) AS row_count"), estimate)
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Return the `row_count` and approximate quantile (always an observed value) per group and `percentile`."""
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    fractions_expr = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    estimate = F.expr(
        f"percentile_approx({quote(value_col)}, {fractions_expr}, {QUANTILE_ACCURACY}) AS estimates"
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.expr(f"count({quote(value_col)}) AS row_count"), estimate)
        .selectExpr("*", f"posexplode(estimates) AS (position, {quote(output_col)})")
        .select(
            *group_cols,
            F.expr(f"{percentiles_expr}[position] AS percentile"),
            "row_count",
            output_col,
        )
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the most frequent non-null keys as `key_value`, `keyed_rows` and `estimated_rows`.

    `keyed_rows` is the exact number of rows with a non-null key. Every key with at least `min_share` of those rows
    is returned, and no key with less than half of that share.
    """
    cutoff = 0.75 * min_share
    max_keys = math.ceil(1 / cutoff)
    top_k_expr = f"approx_top_k({quote(key)}, {max_keys}, {max_keys * _COUNTERS_PER_HEAVY_KEY}) AS top"
    return (
        df.filter(f"{quote(key)} IS NOT NULL")
        .selectExpr("count(1) AS keyed_rows", top_k_expr)
        .selectExpr("keyed_rows", "inline(top) AS (key_value, estimated_rows)")
        .filter(f"estimated_rows >= {cutoff} * keyed_rows")
        .select("key_value", "keyed_rows", "estimated_rows")
    )
