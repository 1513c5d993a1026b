"""Sales queries that run against a dataset directory and need no landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.plans.datasets import BATCH_NO_COLUMN, read_dataset
from brookmill.plans.sales.jobs import find_duplicate_files
from brookmill.skew import repartition_small_input
from brookmill.sources.json_records import count_field_types


def sales_json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields and value types in each JSON batch to detect schema drift before loading."""
    return count_field_types(
        repartition_small_input(read_dataset(spark, data_dir, "sales_json")),
        "line",
        [BATCH_NO_COLUMN],
    )


def sales_resent_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV and JSON files that were resent under a new name, whose sales would be double-counted."""
    csv_files, json_files = (
        find_duplicate_files(read_dataset(spark, data_dir, name))
        for name in ("sales_csv", "sales_json")
    )
    return csv_files.union(json_files)
