"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. That excludes the
most common case here, a lookup that was just deduplicated by key, so hot keys are salted explicitly.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from brookmill.session import get_parallelism
from brookmill.sqltext import join_quoted_names, quote, quote_all

logger = logging.getLogger(__name__)

ROWS_PER_TASK_SETTING = "spark.brookmill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

SALT_COLUMN = "__piece"

_SAMPLES_PER_TASK = 20
_TYPICAL_ROW_BYTES = 64
_MAX_SALT_BUCKETS = 20_000
_BITMAP_WORDS = 1 << 18
_EXACT_TYPES = (
    IntegralType,
    DecimalType,
    StringType,
    BooleanType,
    DateType,
    TimestampType,
)
# Spark does not create input splits smaller than this.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def salt_expr(df: DataFrame) -> str:
    """Build a SQL salt expression that distributes rows evenly, including exact duplicates.

    The salt must be deterministic across task retries, so it depends on the input partition but not on row order.
    Floating-point columns are excluded because their rounding can depend on summation order.
    """
    exact_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return f"xxhash64({', '.join([*quote_all(exact_columns), 'spark_partition_id()'])})"


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input too small to split, to parallelize expensive per-row work. Other input is not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or _estimate_input_bytes(df) >= cores * _SMALLEST_SPLIT_BYTES
        else df.repartition(cores)
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys that need salting, with estimated row counts (`rows`) and salt bucket counts (`pieces`) by key hash.

    The estimates only affect partitioning. Results are the same regardless of which keys are salted.
    """

    keys: Sequence[str]
    rows: dict[int, int] = field(default_factory=dict)
    pieces: dict[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def key_hash(self) -> str:
        return f"xxhash64({join_quoted_names(self.keys)})"

    @property
    def is_hot(self) -> str:
        return f"{self.key_hash} IN ({', '.join(f'{key}L' for key in self.pieces)})"

    @property
    def piece_count(self) -> str:
        """A SQL expression for the number of salt buckets for a row's key."""
        map_entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.pieces.items()
        )
        return f"IF({self.is_hot}, map({map_entries})[{self.key_hash}], 1)"

    @property
    def join_keys(self) -> list[str]:
        """The join keys for the outputs of `split` and `replicate`."""
        return [*self.keys, SALT_COLUMN] if self else list(self.keys)

    def split(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt buckets."""
        if not self:
            return df
        return df.selectExpr(
            "*",
            f"CAST(pmod({salt_expr(df)}, {self.piece_count}) AS INT) AS {SALT_COLUMN}",
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt bucket."""
        if not self:
            return lookup_df
        return lookup_df.selectExpr(
            "*", f"explode(sequence(0, {self.piece_count} - 1)) AS {SALT_COLUMN}"
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a small sample which values of `keys`, including null, have too many rows for one task.

    At most a few keys per task slot are collected; any remaining key has fewer rows than the per-slot average.
    Sampling is skipped when the input is small enough for a single task.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    if df.isStreaming or _estimate_input_bytes(df) < rows_per_task * _TYPICAL_ROW_BYTES:
        return HotKeys(keys)

    max_buckets = min(4 * get_parallelism(spark), _MAX_SALT_BUCKETS)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    top_keys = (
        df.selectExpr(f"{HotKeys(keys).key_hash} AS key_hash")
        .sample(fraction=fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(f"count >= {2 * rows_per_task * fraction}")
        .orderBy("count", ascending=False)
        .limit(max_buckets)
        .collect()
    )
    row_counts = {
        key: math.ceil(sample_count / fraction) for key, sample_count in top_keys
    }
    rows_per_bucket = max(rows_per_task, sum(row_counts.values()) / max_buckets)
    row_counts = {
        key: count for key, count in row_counts.items() if count > rows_per_bucket
    }
    if row_counts:
        logger.info(
            "Splitting %d hot values of %s with about %d rows",
            len(row_counts),
            list(keys),
            sum(row_counts.values()),
        )
    return HotKeys(
        keys,
        row_counts,
        {key: math.ceil(count / rows_per_bucket) for key, count in row_counts.items()},
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `df` to `lookup_df`, salting hot keys to avoid skew. Null keys never match.

    The output has the columns of `df`, followed by the non-key columns of `lookup_df`. A streaming `df` cannot be
    sampled, so its hot keys are estimated from `like`, a representative batch such as the rows ingested so far.
    The salt hashes most atomic columns of `df`, so prune unneeded columns first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}.")
    lookup_df = _align_integer_key_types(lookup_df, df, keys)
    hot_keys = (
        find_hot_keys(df if like is None else like, keys)
        if _benefits_from_salting(df, lookup_df, keys)
        else HotKeys(keys)
    )
    joined_df = hot_keys.split(df).join(
        hot_keys.replicate(lookup_df), hot_keys.join_keys, how
    )
    lookup_columns = (
        [name for name in lookup_df.columns if name not in keys]
        if how in ("inner", "left")
        else []
    )
    return joined_df.selectExpr(*quote_all([*df.columns, *lookup_columns]))


def many_to_many_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a left `lookup_join` against a lookup with duplicate keys, handling skew on both sides."""
    lookup_df = _align_integer_key_types(lookup_df, df, keys).dropna(subset=list(keys))
    lookup_hot_keys = (
        find_hot_keys(lookup_df, keys)
        if _benefits_from_salting(df, lookup_df, keys)
        else None
    )
    if not lookup_hot_keys:
        return lookup_join(df, lookup_df, keys, like=like)

    def replicate_per_bucket(left_df: DataFrame | None) -> DataFrame | None:
        return (
            None
            if left_df is None
            else lookup_hot_keys.replicate(left_df).withColumnRenamed(
                SALT_COLUMN, "__part"
            )
        )

    salted_lookup_df = (
        lookup_hot_keys.split(lookup_df)
        .withColumnRenamed(SALT_COLUMN, "__part")
        .selectExpr("*", "true AS __found")
    )
    joined_df = lookup_join(
        replicate_per_bucket(df),
        salted_lookup_df,
        [*keys, "__part"],
        like=replicate_per_bucket(like),
    )
    # A hot lookup key always matches in at least one bucket, so drop unmatched replicas caused by empty buckets.
    return joined_df.filter(f"__found OR NOT {lookup_hot_keys.is_hot}").drop(
        "__part", "__found"
    )


def prefilter_by_join_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows of `df` with no match in `lookup_df` before a shuffle join. Matching rows are always kept.

    Keys are tested against a broadcast bitmap of the lookup's key hashes, which is bounded regardless of lookup size.
    """
    if not _benefits_from_salting(df, lookup_df, keys):
        return df
    key_hash = HotKeys(keys).key_hash
    word_index = f"pmod({key_hash}, {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned({key_hash}, 58)))"
    bitmap_df = lookup_df.groupBy(F.expr(f"{word_index} AS __word")).agg(
        F.expr(f"bit_or({bit_mask}) AS __bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word_index} = __word AND ({bit_mask} & __bits) <> 0"),
        "left_semi",
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def _align_integer_key_types(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast integer keys in `lookup_df` to their types in `df`. Values that overflow could not have matched."""
    for key in keys:
        lookup_type = lookup_df.schema[key].dataType
        target_type = df.schema[key].dataType
        if (
            lookup_type != target_type
            and isinstance(lookup_type, IntegralType)
            and isinstance(target_type, IntegralType)
        ):
            lookup_df = lookup_df.withColumn(
                key, lookup_df[quote(key)].try_cast(target_type)
            )
    return lookup_df


def _benefits_from_salting(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Return False if the lookup will be broadcast or the key types differ (equal values would hash differently)."""
    if any(
        df.schema[key].dataType.simpleString()
        != lookup_df.schema[key].dataType.simpleString()
        for key in keys
    ):
        return False
    return not is_broadcastable(lookup_df)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df`. Spark reports a very large value when a size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
