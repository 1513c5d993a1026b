"""Schemas and readers for the raw bookstore datasets, stored as `<data_dir>/<name>.parquet`.

The source enforces no constraints: expect nulls in any column, duplicate rows and orphaned foreign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.storage import escape_glob

# The ingestion batch a row arrived in. Batch order does not imply event order.
BATCH_NO_COLUMN = "batch_no"

ORDER_COLUMNS = (
    "order_id BIGINT, order_timestamp BIGINT, customer_id BIGINT, quantity BIGINT, total DOUBLE, "
    "books ARRAY<STRUCT<book_id: BIGINT, quantity: BIGINT, subtotal: DOUBLE>>"
)
CUSTOMER_COLUMNS = "customer_id BIGINT, email STRING, profile STRING, updated TIMESTAMP"
BOOK_COLUMNS = (
    "book_id BIGINT, title STRING, author STRING, category STRING, price DOUBLE"
)
BOOK_CHANGE_COLUMNS = f"{BOOK_COLUMNS}, row_status STRING, row_time TIMESTAMP"
USER_CHANGE_COLUMNS = (
    "user_id BIGINT, name STRING, city STRING, operation STRING, sequence_num BIGINT"
)
DEVICE_COLUMNS = "device_id BIGINT, device_name STRING, humidity BIGINT, reading_ms BIGINT, reading_value DOUBLE"
EMPLOYEE_COLUMNS = "id BIGINT, name STRING, salary DOUBLE"
_FILE_LINE_COLUMNS = "file_name STRING, line_no BIGINT, line STRING"

SCHEMAS = {
    "order_feed": f"{ORDER_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "customer_profiles": f"{CUSTOMER_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "book_catalog": f"{BOOK_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "book_changes": f"{BOOK_CHANGE_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "user_changes": f"{USER_CHANGE_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "sales_csv": f"{_FILE_LINE_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "sales_json": f"{_FILE_LINE_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "sales_repairs": f"file_name STRING, line STRING, fixed_line STRING, {BATCH_NO_COLUMN} INT",
    "book_change_lines": f"{_FILE_LINE_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "iot_devices": DEVICE_COLUMNS,
    "iot_updates": f"{DEVICE_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "iot_files": f"file_path STRING, content STRING, {BATCH_NO_COLUMN} INT",
    "employees": f"{EMPLOYEE_COLUMNS}, {BATCH_NO_COLUMN} INT",
    "nested_data": "row_key BIGINT, vals ARRAY<INT>, nested_vals ARRAY<ARRAY<INT>>",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def read_dataset_without_batch_no(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a dataset and drop its batch number column."""
    return read_dataset(spark, data_dir, name).drop(BATCH_NO_COLUMN)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream. Uses a glob because the streaming file source rejects a path to a single file."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    )
