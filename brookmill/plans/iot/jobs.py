"""Ingestion and upsert jobs for the device table. Existing devices with a null name are never updated."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brookmill.operators.merge import Merge, merge_into
from brookmill.plans.datasets import BATCH_NO_COLUMN, DEVICE_COLUMNS
from brookmill.schemas import conform_to_schema
from brookmill.sources.files import FileFormat, read_files
from brookmill.sources.json_records import read_documents
from brookmill.streaming.upserts import merge_stream
from brookmill.tables import KeyedTable, Table, Warehouse

REPORT_FILE_FORMAT = FileFormat("json", expected=DEVICE_COLUMNS)
PREVIEW_ROWS = 10

# The source is not deduplicated, so the merge fails if multiple reports match a named device.
UPSERT_WITHOUT_DEDUP = Merge(keys=["device_id"], guard="target.device_name IS NOT NULL")
UPSERT = replace(
    UPSERT_WITHOUT_DEDUP,
    newest_by=["reading_ms", "device_name", "humidity", "reading_value"],
)
UPSERT_KEEPING_READINGS = replace(UPSERT, update=["device_name", "humidity"])
UPSERT_INSERTING_READINGS = replace(
    UPSERT, insert=["device_id", "reading_ms", "reading_value"]
)

_DEVICE_TABLE_COMMENT = "The stored state of each sensor"


def device_table(warehouse: Warehouse, location: str | None = None) -> Table:
    return warehouse.table("iot_data", _DEVICE_TABLE_COMMENT, location)


def live_device_table(warehouse: Warehouse) -> KeyedTable:
    """Return the keyed device table for frequent merges, which write only the affected devices."""
    return warehouse.keyed_table("iot_live", UPSERT.keys, _DEVICE_TABLE_COMMENT)


def read_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read device reports directly from JSON Lines files, inferring the schema."""
    return conform_to_schema(
        read_files(spark, source_dir, REPORT_FILE_FORMAT),
        DEVICE_COLUMNS,
        keep_others=True,
    )


def preview(
    spark: SparkSession, source_dir: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to `num_rows` arbitrary reports from `source_dir` without loading them into a table."""
    return read_reports(spark, source_dir).limit(num_rows)


def upsert_from_files(
    warehouse: Warehouse, devices_dir: str, reports_dir: str
) -> Table:
    """Create the device table from `devices_dir` if it does not exist, then upsert each device's latest report."""
    spark = warehouse.spark
    table = device_table(warehouse)
    if not table.exists:
        table.create_as(read_reports(spark, devices_dir))
    view_name = f"{warehouse.database}_device_reports"
    read_reports(spark, reports_dir).createOrReplaceTempView(view_name)
    merge_into(table, spark.table(view_name), UPSERT)
    return table


def merge_report_stream(
    reports: DataFrame, table: KeyedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of reports one ingestion batch at a time, quarantining those with a null device ID."""
    quarantine = table.warehouse.table(
        f"{table.name}_keyless", "Reports without a device id"
    )
    return merge_stream(
        reports, table, UPSERT, quarantine, trigger_interval, delivery=BATCH_NO_COLUMN
    )


def read_gateway_uploads(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively read gateway reports from multiline JSON files, with one `corrupt` row per malformed file."""
    return read_documents(spark, root_dir, DEVICE_COLUMNS)


def upload_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "iot_uploads", "The bytes of every file that a gateway uploaded"
    )


def compute_upload_checksums(uploads: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each stored upload, to verify against the values the gateway reported."""
    return uploads.selectExpr(
        "file_path",
        "bigint(length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
    )
