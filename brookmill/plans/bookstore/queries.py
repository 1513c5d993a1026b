"""Cross-domain bookstore queries that run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brookmill.plans.books import catalog
from brookmill.plans.books.jobs import compute_current_books
from brookmill.plans.bookstore.base_tables import BaseTables
from brookmill.plans.bookstore.flow import books_sales_sql
from brookmill.plans.customers.jobs import customer_details
from brookmill.plans.datasets import (
    read_dataset,
    read_dataset_without_batch_no,
    stream_dataset,
)
from brookmill.plans.orders import enrichment, streams
from brookmill.plans.orders.quality import VALID_ORDER_NUMBER
from brookmill.streaming.monitor import (
    list_active_streams,
    catch_up,
    stop_streams,
    get_stream_status,
)
from brookmill.tables import scratch_warehouse

_MONITOR_TRIGGER_INTERVAL = "100 milliseconds"


def bookstore_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the typed base tables, then read the orders table from the catalog."""
    tables = BaseTables(scratch_warehouse(spark, "bookstore"))
    tables.fill(
        *(
            read_dataset_without_batch_no(spark, data_dir, name)
            for name in ("customer_profiles", "book_catalog", "order_feed")
        )
    )
    return spark.table(tables.orders.full_name)


def books_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the `books_sales` view over the current books table and the cleaned orders."""
    books_table = scratch_warehouse(spark, "bookstore").table("books_silver")
    books_table.replace(
        compute_current_books(read_dataset(spark, data_dir, "book_changes"))
    )
    orders = read_dataset(spark, data_dir, "order_feed")
    profiles = read_dataset(spark, data_dir, "customer_profiles")
    cleaned_orders = enrichment.enrich_orders(
        orders.filter(VALID_ORDER_NUMBER.condition), customer_details(profiles)
    )
    cleaned_orders.createOrReplaceTempView("cleaned_orders")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW books_sales AS {books_sales_sql('cleaned_orders', books_table.full_name)}"
    )
    return spark.table("books_sales")


def stream_status_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the author count and hourly totals streams and return their status before and after stopping (`moment`)."""
    warehouse = scratch_warehouse(spark, "bookstore")
    stream_prefix = f"{warehouse.database}."
    books = stream_dataset(spark, data_dir, "book_catalog")
    orders = stream_dataset(spark, data_dir, "order_feed")
    try:
        queries = [
            catalog.count_books_per_author(warehouse, books, _MONITOR_TRIGGER_INTERVAL),
            streams.stream_hourly_totals(
                orders, streams.hourly_table(warehouse), _MONITOR_TRIGGER_INTERVAL
            ),
        ]
        for query in queries:
            catch_up(query)
        running_statuses = get_stream_status(
            spark, list_active_streams(spark, stream_prefix)
        ).selectExpr("'running' AS moment", "*")
    finally:
        stopped_queries = stop_streams(spark, stream_prefix)
    statuses = running_statuses.union(
        get_stream_status(spark, stopped_queries).selectExpr("'stopped'", "*")
    )
    return statuses.withColumn("stream_name", F.substring_index("stream_name", ".", -1))
