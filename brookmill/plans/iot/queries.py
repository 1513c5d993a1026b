"""IoT queries that run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.operators.layout import (
    FILE_NUMBER,
    TARGET_FILE_BYTES,
    cluster,
    compact,
    get_file_totals,
)
from brookmill.operators.merge import AmbiguousMergeError, Merge, merge_into
from brookmill.plans.datasets import (
    BATCH_NO_COLUMN,
    read_dataset,
    read_dataset_without_batch_no,
)
from brookmill.plans.iot import jobs
from brookmill.session import new_scratch_path, create_small_df
from brookmill.tables import Table, scratch_warehouse

# Default for the last batch included in the first of the two merges.
FIRST_MERGE_LAST_BATCH = 5
MIN_CLUSTERED_FILES = 4


def iot_create_if_absent(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create the device table at `location`. The second create, from the reports, is a no-op."""
    table = jobs.device_table(
        scratch_warehouse(spark, "iot"), location or new_scratch_path(spark, "devices")
    )
    table.create_as(read_dataset(spark, data_dir, "iot_devices"))
    table.create_as(read_dataset(spark, data_dir, "iot_updates"))
    return spark.table(table.full_name)


def iot_merge_update_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device table after a merge that updates only the name and humidity of matched devices."""
    return _create_merged_table(spark, data_dir, jobs.UPSERT_KEEPING_READINGS).read()


def iot_merge_insert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device table after a merge that inserts only the ID and reading columns for new devices."""
    return _create_merged_table(spark, data_dir, jobs.UPSERT_INSERTING_READINGS).read()


def iot_merge_ambiguity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all reports without deduplication and return the devices with ambiguous matches (empty on success)."""
    try:
        _create_merged_table(spark, data_dir, jobs.UPSERT_WITHOUT_DEDUP)
    except AmbiguousMergeError as error:
        return error.conflicts
    return create_small_df(
        spark, [], "device_id BIGINT, source_rows BIGINT, target_rows BIGINT"
    )


def iot_write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device table's history after a create, a merge and a compaction."""
    table = _create_device_table(spark, data_dir)
    merge_into(
        table,
        read_dataset_without_batch_no(spark, data_dir, "iot_updates").filter(
            jobs.UPSERT.has_key
        ),
        jobs.UPSERT,
    )
    compact(table)
    return table.history().drop("folders")


def iot_merge_target_optimize(
    spark: SparkSession, data_dir: str, cutoff_batch: int = FIRST_MERGE_LAST_BATCH
) -> DataFrame:
    """Run two merges, clustering by device ID after each, and return the device rows with their `file_no`."""
    table = jobs.live_device_table(scratch_warehouse(spark, "iot"))
    table.replace(read_dataset(spark, data_dir, "iot_devices"), operation="CREATE")
    reports = read_dataset(spark, data_dir, "iot_updates").filter(jobs.UPSERT.has_key)
    for comparison_op in ("<=", ">"):
        merge_into(
            table,
            reports.filter(f"{BATCH_NO_COLUMN} {comparison_op} {cutoff_batch}").drop(
                BATCH_NO_COLUMN
            ),
            jobs.UPSERT,
        )
        cluster(
            table,
            ["device_id"],
            min(
                get_file_totals(table).size_bytes // MIN_CLUSTERED_FILES,
                TARGET_FILE_BYTES,
            ),
        )
    return table.read().selectExpr("*", f"{FILE_NUMBER} AS file_no")


def _create_device_table(spark: SparkSession, data_dir: str) -> Table:
    table = jobs.device_table(scratch_warehouse(spark, "iot"))
    table.create_as(read_dataset(spark, data_dir, "iot_devices"))
    return table


def _create_merged_table(
    spark: SparkSession, data_dir: str, merge_spec: Merge
) -> Table:
    table = _create_device_table(spark, data_dir)
    merge_into(
        table, read_dataset_without_batch_no(spark, data_dir, "iot_updates"), merge_spec
    )
    return table
