"""Employee queries that run against a dataset directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brookmill.functions.sql_functions import NAME_LENGTH
from brookmill.operators.layout import FILE_NUMBER, cluster
from brookmill.plans.datasets import read_dataset, read_dataset_without_batch_no
from brookmill.plans.employees import jobs
from brookmill.tables import scratch_warehouse

# With fewer files, data skipping is ineffective when filtering on only one of two clustering columns.
MIN_CLUSTERED_FILES = 16


def employees_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees table after many small inserts and a full maintenance run, which must not change any row."""
    table = jobs.employee_table(scratch_warehouse(spark, "employees"))
    jobs.insert_batches(table, read_dataset(spark, data_dir, "employees"))
    jobs.run_upkeep(table, cluster_by=["id"])
    return table.read()


def employees_zorder_cluster(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("id", "salary")
) -> DataFrame:
    """Z-order the employees table by `columns` and return each row with the `file_no` of its data file."""
    table = scratch_warehouse(spark, "employees").table("employees")
    table.create_as(read_dataset_without_batch_no(spark, data_dir, "employees"))
    cluster(table, columns, min_files=MIN_CLUSTERED_FILES)
    return table.read().selectExpr("*", f"{FILE_NUMBER} AS file_no")


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL function `get_name_length` and apply it to all employee and user names."""
    NAME_LENGTH.register(spark)
    employees, users = (
        read_dataset(spark, data_dir, name).select("name")
        for name in ("employees", "user_changes")
    )
    employees.union(users).createOrReplaceTempView("all_names")
    return spark.table("all_names").selectExpr(
        "name", "get_name_length(name) AS name_length"
    )
