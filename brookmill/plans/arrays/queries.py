"""Queries that run the array functions on a dataset directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.functions.arrays import (
    add_position,
    add_to_each,
    add_to_each_nested,
    random_integers,
)
from brookmill.plans.datasets import read_dataset

_ROWS_PER_PARTITION = 1_000_000
_RANDOM_UPPER_BOUND = 100


def nested_values_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's array alongside a copy with every element incremented by one."""
    df = read_dataset(spark, data_dir, "nested_data")
    return df.select("row_key", "vals", add_to_each("vals", 1).alias("vals_plus_one"))


def nested_transform_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the index to each flat array element and the row key to each nested array element."""
    return read_dataset(spark, data_dir, "nested_data").select(
        "row_key",
        add_position("vals").alias("plus_index"),
        add_to_each_nested("nested_vals", F.col("row_key")).alias("plus_key"),
    )


def seeded_random_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate flat and nested random arrays from the same seeds, with as many rows as the array dataset.

    Random values depend on partitioning, so the partition count is derived from the row count, not the cluster size.
    """
    row_count = read_dataset(spark, data_dir, "nested_data").count()
    flat = random_integers([1, 2, 3, 4, 5], _RANDOM_UPPER_BOUND)
    nested = F.array(
        random_integers([1, 2], _RANDOM_UPPER_BOUND),
        random_integers([3, 4, 5], _RANDOM_UPPER_BOUND),
    )
    ids = spark.range(
        row_count, numPartitions=max(1, math.ceil(row_count / _ROWS_PER_PARTITION))
    )
    return ids.select("id", flat, nested).toDF("row_key", "vals", "nested_vals")
