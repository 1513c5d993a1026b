"""Customer queries that run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.functions.sql_functions import build_domain_url_function
from brookmill.plans.customers import jobs
from brookmill.plans.datasets import read_dataset
from brookmill.tables import scratch_warehouse

LINK_PREFIX = "https://links.example/"


def customer_email_urls(
    spark: SparkSession, data_dir: str, prefix: str = LINK_PREFIX
) -> DataFrame:
    """Register the SQL function `get_url` and use it to build a URL from each customer's email domain."""
    build_domain_url_function(prefix).register(spark)
    profiles = read_dataset(spark, data_dir, "customer_profiles")
    return profiles.selectExpr("customer_id", "email", "get_url(email) AS url")


def customer_profile_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten profiles into columns, distinguishing invalid profiles from missing ones."""
    return jobs.flatten_profiles(read_dataset(spark, data_dir, "customer_profiles"))


def customers_newer_wins_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches and return one row per customer. Older records never overwrite newer ones."""
    profiles = read_dataset(spark, data_dir, "customer_profiles")
    return jobs.merge_profile_batches(
        scratch_warehouse(spark, "customers"), profiles
    ).read()


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared email addresses."""
    return jobs.build_identity_groups(
        read_dataset(spark, data_dir, "customer_profiles")
    )
