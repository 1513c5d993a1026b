"""Stored order tables: incremental loading, monthly partitioning and table statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.functions.times import utc_month
from brookmill.operators.layout import (
    FILE_PARTITION,
    TARGET_FILE_BYTES,
    cluster,
    compact,
    get_file_totals,
    list_live_files,
)
from brookmill.operators.partition_upsert import upsert_partitions
from brookmill.plans.datasets import BATCH_NO_COLUMN, ORDER_COLUMNS
from brookmill.plans.orders.shapes import with_order_time
from brookmill.sources.files import SOURCE_FILE_COLUMN, FileFormat
from brookmill.sources.load_once import FileLoader
from brookmill.tables import PartitionedTable, StoredTable, Table, Warehouse

# Keep the row from the latest batch for each order; the other columns break ties within a batch.
AMENDMENT_SORT_COLUMNS = [
    BATCH_NO_COLUMN,
    "order_timestamp",
    "total",
    "quantity",
    "customer_id",
]

_BOOK_COUNT_EXPR = "nvl(sum(array_size(books)), 0) AS book_elements"
_CONTENT_STATS_EXPRS = (
    "count(1) AS row_count",
    "count(DISTINCT order_id) AS order_ids",
    _BOOK_COUNT_EXPR,
)


def load_new_parquet_files(table: Table, source_dir: str) -> DataFrame:
    """Load new Parquet files and return `rows_added` with the table's resulting row and book counts."""
    table.create(f"{ORDER_COLUMNS}, {SOURCE_FILE_COLUMN} STRING")
    result = FileLoader(table).load(
        source_dir, FileFormat("parquet", schema=ORDER_COLUMNS)
    )
    return table.read().selectExpr(
        f"{result.rows_added}L AS rows_added",
        "count(1) AS table_rows",
        _BOOK_COUNT_EXPR,
    )


def monthly_table(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.partitioned_table(
        "orders_by_month", "order_month", "Orders by UTC month"
    )


def with_month(orders: DataFrame) -> DataFrame:
    """Add the UTC `order_month`, which is `unknown` for an order without a valid timestamp."""
    month = F.nvl(utc_month("order_time"), F.lit("unknown"))
    return with_order_time(orders).withColumn("order_month", month).drop("order_time")


def upsert_by_month(table: PartitionedTable, orders: DataFrame) -> list[str]:
    """Upsert late and amended orders into the monthly table and return the rewritten month partitions."""
    return upsert_partitions(
        table,
        with_month(orders.filter("order_id IS NOT NULL")),
        ["order_id"],
        AMENDMENT_SORT_COLUMNS,
    )


def cluster_months_with_report(
    table: PartitionedTable,
    columns: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Cluster modified partitions and return each month's content and file statistics with an `untouched` flag."""
    files_before = list_live_files(table).selectExpr(
        SOURCE_FILE_COLUMN, "size_bytes AS before"
    )
    cluster(table, columns, target_file_bytes)
    file_stats = (
        files_before.join(
            list_live_files(table).selectExpr(
                SOURCE_FILE_COLUMN, "size_bytes AS after"
            ),
            SOURCE_FILE_COLUMN,
            "full",
        )
        .groupBy(F.expr(f"{FILE_PARTITION} AS order_month"))
        .agg(
            F.expr("bool_and(before <=> after) AS untouched"),
            F.expr("count(before) AS files_before"),
            F.expr("sum(before) AS bytes_before"),
            F.expr("count(after) AS files_after"),
        )
    )
    return (
        table.read()
        .groupBy("order_month")
        .agg(*map(F.expr, _CONTENT_STATS_EXPRS))
        .join(file_stats, "order_month")
    )


def compact_with_report(
    table: StoredTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact an orders table and return its content and file statistics before and after, labelled by `stage`."""
    stats_before = _get_table_stats(table, "before")
    compact(table, target_file_bytes)
    return stats_before.union(_get_table_stats(table, "after"))


def _get_table_stats(table: StoredTable, stage: str) -> DataFrame:
    totals = get_file_totals(table)
    return table.read().selectExpr(
        f"'{stage}' AS stage",
        *_CONTENT_STATS_EXPRS,
        f"{totals.file_count}L AS file_count",
        f"{totals.size_bytes}L AS size_bytes",
    )
