"""Queries that run the audits on a dataset directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from brookmill.operators.audits import audit_change_feed, find_key_violations
from brookmill.operators.sketches import find_heavy_hitters
from brookmill.plans.audits import jobs
from brookmill.plans.datasets import read_dataset, read_dataset_without_batch_no

PRIMARY_KEYS = {
    "customer_profiles": "customer_id",
    "book_catalog": "book_id",
    "order_feed": "order_id",
}

# The key, operation and sequence columns of each change feed.
CHANGE_FEEDS = {
    "book_changes": ("book_id", "row_status", "row_time"),
    "user_changes": ("user_id", "operation", "sequence_num"),
}

# The join or merge key of each feed.
JOIN_KEYS = {
    "order_feed": "customer_id",
    "book_changes": "book_id",
    "user_changes": "user_id",
    "iot_updates": "device_id",
}

HOT_KEY_THRESHOLD = 0.01


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys, and whether the rows sharing a key are exact duplicates."""
    findings = {
        name: find_key_violations(
            read_dataset_without_batch_no(spark, data_dir, name), [key]
        )
        for name, key in PRIMARY_KEYS.items()
    }
    return _union_findings(findings).toDF(
        "table_name", "key_value", "row_count", "distinct_rows"
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys, null sequences, unknown operations, duplicates and conflicts in each change feed."""
    findings = {
        name: audit_change_feed(
            read_dataset_without_batch_no(spark, data_dir, name), *columns
        )
        for name, columns in CHANGE_FEEDS.items()
    }
    return _union_findings(findings).toDF("feed", "problem", "row_count")


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned customer and book references in orders, which would cause nulls or dropped rows in enrichment."""
    orders = read_dataset(spark, data_dir, "order_feed")
    profiles = read_dataset(spark, data_dir, "customer_profiles")
    return jobs.find_orphaned_references(
        orders, profiles, read_dataset(spark, data_dir, "book_changes")
    )


def hot_keys_approx(
    spark: SparkSession, data_dir: str, min_share: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Report keys with roughly `min_share` or more of a feed's rows, which would skew its merges and lookups."""
    findings = {
        name: find_heavy_hitters(read_dataset(spark, data_dir, name), key, min_share)
        for name, key in JOIN_KEYS.items()
    }
    return _union_findings(findings).toDF(
        "feed", "key_value", "feed_rows", "estimated_rows"
    )


def _union_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union the findings of several datasets, adding the dataset name as the first column."""
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS dataset", "*") for name, df in findings.items()),
    )
