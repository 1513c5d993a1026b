"""Batch queries over the user change feed, for backfills or for validating the streaming tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.operators.cdc import build_scd_type1, build_scd_type2
from brookmill.plans.datasets import read_dataset
from brookmill.plans.users.jobs import USER_FEED


def users_latest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user (SCD Type 1), applying deletes and truncates."""
    return build_scd_type1(read_dataset(spark, data_dir, "user_changes"), USER_FEED)


def users_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user with its validity interval (SCD Type 2)."""
    return build_scd_type2(read_dataset(spark, data_dir, "user_changes"), USER_FEED)
